"""Convert conversations into fine-tuning examples, one per assistant reply.

An example is the conversation up to and including that reply, and the loss mask covers only the
reply's text. Each turn is rendered as ``### role: text</turn>`` followed by a newline. These
delimiters are escaped in roles and texts, so that no message can inject a turn and every example
round-trips exactly. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import get_shuffle_partitions

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Applied in this order and unescaped in reverse. Backslashes are escaped first, so that every
# backslash in the output starts an escape sequence.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))


def expand_replies(
    turns: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    *,
    assistant_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 16,
) -> DataFrame:
    """Expand conversations into one training example per assistant reply.

    Returns the id, ``n_turns``, ``text``, ``loss_start``, ``loss_end`` and ``is_last``. The loss
    mask covers the code points in ``[loss_start, loss_end)``. ``is_last`` marks a conversation's
    longest example. With ``keep_unanswered``, a conversation that does not end in a reply gets an
    extra example with all its turns and an empty loss span, so that no turn is lost. Long
    conversations are repartitioned in chunks of ``examples_per_task`` examples; the only size limit
    is that each example is a single row and must fit in memory.

    Turns are ordered by ``order_col`` with nulls last, breaking ties by role and then text. Null
    roles and texts become empty strings, duplicate rows are kept as separate turns, and rows with a
    null id form one conversation. Long texts are not truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    turn = F.struct(
        F.col(order_col).isNull().alias("is_unplaced"),
        F.col(order_col).alias("place"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    conversations = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def build_example(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == assistant_role
        is_unanswered_end = F.lit(keep_unanswered) & (index == F.size("turns") - 1)
        loss_length = F.when(
            is_reply, F.length(_escape(turn["text"], TEXT_ESCAPES))
        ).otherwise(0)
        example = F.struct((index + 1).alias("n_turns"), loss_length.alias("trained"))
        return F.when(is_reply | is_unanswered_end, example)

    examples = F.array_compact(F.transform("turns", build_example)).alias("examples")
    rendered = conversations.select(
        "id", F.transform("turns", _render_turn).alias("rendered"), examples
    )
    rendered = rendered.withColumn(
        "longest", F.try_element_at("examples", F.lit(-1))["n_turns"]
    )

    is_long = F.size("examples") > examples_per_task
    chunk_starts = F.sequence(F.lit(1), F.size("examples"), F.lit(examples_per_task))
    long_chunks = (
        rendered.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("examples", F.slice("examples", F.col("first"), examples_per_task))
        .repartition(get_shuffle_partitions(turns), "id", "first")
    )
    chunks = rendered.filter(~is_long).unionByName(long_chunks.drop("first"))
    prefixes = chunks.select(
        "id", "rendered", "longest", F.inline("examples")
    ).withColumn("text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), ""))
    loss_end = F.length("text").cast("bigint") - len(TURN_END)
    return prefixes.select(
        F.col("id").alias(id_col),
        "n_turns",
        "text",
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (F.col("n_turns") == F.col("longest")).alias("is_last"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1
        )
        content = F.substr(turn, role_end + len(ROLE_END))
        parts = _unescape(role, ROLE_ESCAPES), _unescape(content, TEXT_ESCAPES)
        return F.struct(parts[0].alias("role"), parts[1].alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_target(
    text_col: str = "text", start_col: str = "loss_start", end_col: str = "loss_end"
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(
        F.substr(text_col, F.col(start_col) + 1, F.col(end_col) - F.col(start_col)),
        TEXT_ESCAPES,
    )


def _render_turn(turn: Column) -> Column:
    role = _escape(turn["role"], ROLE_ESCAPES)
    text = _escape(turn["text"], TEXT_ESCAPES)
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
