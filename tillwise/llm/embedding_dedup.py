"""Group near-duplicate embeddings by cosine similarity.

Exact duplicates are merged first. A spill forest (:mod:`tillwise.llm.spill_forest`) finds and
verifies edges between the distinct vectors, and the connected components form the groups. Edges in
each group are then counted exactly, without materializing them (:mod:`tillwise.llm.link_counts`).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import with_component_ids
from tillwise.llm.link_counts import count_links
from tillwise.llm.spill_forest import SpillForest
from tillwise.operators.joins import lookup
from tillwise.workspace import stage


def embedding_groups(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    *,
    min_cosine: float = 0.98,
    forest: SpillForest = SpillForest(),
    tile_size: int = 1024,
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows share an edge if their double-precision cosine similarity is at least ``min_cosine``
    and they match on the ``within`` column, if given. ``n_links`` is the row's degree,
    ``component_id`` is the minimum id in its connected component, and the row with that id is
    ``kept``. There are no false positives, but the forest may miss an edge between two groups.

    A row has no edges if its ``within`` value is null, or its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths are never compared. Duplicate rows are
    connected to each other and get the same result. A null id is never the minimum and never kept.
    Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col(vector_col)
    group_key = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = group_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest_parts = [
        F.hex(F.xxhash64(F.lit(salt), group_key, vector)) for salt in ("high", "low")
    ]
    hashed = embeddings.select(
        F.col(id_col).alias("id"),
        F.when(is_valid, F.concat_ws("-", *digest_parts)).alias("digest"),
        F.struct(group_key.alias("value"), F.size(vector).alias("length")).alias(
            "group"
        ),
        vector.alias("vector"),
    )
    by_vector = hashed.dropna(subset="digest").groupBy("digest", "group", "vector")
    deduplicated = by_vector.agg(
        F.min("id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = stage(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    edges = forest.links(nodes, min_cosine)
    components = stage(with_component_ids(nodes.drop("group", "vector"), edges))
    sizes = (
        components.groupBy("label")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    non_singletons = lookup(
        components.select("node", "label", "copies"), stage(sizes), ["label"], "inner"
    )
    members = stage(non_singletons.join(nodes.select("node", "vector"), "node"))
    counts = count_links(members, min_cosine, tile_size)
    n_links = (F.coalesce("reached", "copies") - 1).alias("n_links")
    results = stage(
        components.join(counts, "node", "left").select(
            "digest", "component_id", n_links
        )
    )
    component_id = F.coalesce("component_id", "id")
    return lookup(hashed.select("id", "digest"), results, ["digest"]).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
