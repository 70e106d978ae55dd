"""MLlib models for pooled forecasting, clustering, feature importance and repeat purchases."""

DEFAULT_SEED = 7
