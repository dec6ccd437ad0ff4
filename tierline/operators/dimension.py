"""The current-member dimension: upsert, rebuild, guarded merge and refresh.

Plain Parquet has no MERGE, so every operation here is a key join that picks
whole rows: a per-column ``coalesce`` would bring old values back where the
new record holds a real NULL.

Two forms are offered:

* ``upsert`` - the unconditional merge: a matched member takes the source
  record, whatever its recency.
* ``merge_guarded`` - the recency-guarded merge used for replays, streams and
  incremental loads.  It keeps the ranking columns of the winning record in a
  *state* frame and replaces a member only with a record that ranks higher.
  Because the ranking is a total order, merging batches in any order, or the
  same batch twice, gives the same state as one rebuild over everything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.derive import age_at, stale_at, ts_literal
from tierline.operators.ranking import descending, top_per_key

# Attributes a merge copies from the winning record, in table order.
ATTRIBUTES = (
    "member_name", "enrollment_date", "flight_date", "tier_code", "agent_name", "state", "country",
    "post_code", "dob", "active_member", "age", "stale_member",
)

# Columns of the stored current-member table.
DIM_COLUMNS = ("member_id", *ATTRIBUTES, "updated_ts")

# Rebuilt-dimension columns: the attributes plus whether a feed record won.
REBUILT_COLUMNS = ("member_id", *ATTRIBUTES, "from_feed")

# Ranking columns kept in the merge state beside the attributes.
RANK_COLUMNS = ("from_feed", "src_ingestion_ts", "src_file", "src_line")
STATE_COLUMNS = ("member_id", *ATTRIBUTES, *RANK_COLUMNS)

# Best first: enrolment, flight (NULL lowest), a feed record over the stored
# row, then ingestion time, file and line.
STATE_ORDER = ("enrollment_date", "flight_date", *RANK_COLUMNS)


def _rank_key(prefix: str) -> Column:
    # Struct comparison orders NULL fields lowest, matching STATE_ORDER.
    return F.struct(*[F.col(f"{prefix}.{c}") for c in STATE_ORDER])


def upsert(current: DataFrame, source: DataFrame, run_ts) -> DataFrame:
    """Unconditional merge of one source row per member into the dimension.

    Matches take all attributes from the source (NULLs included) and
    ``updated_ts = run_ts``; new members are inserted likewise; members only in
    the dimension are returned unchanged; nothing is deleted.
    """
    src = source.select(
        "member_id", *ATTRIBUTES, ts_literal(run_ts).alias("updated_ts"), F.lit(True).alias("_hit")
    )
    tgt = current.select(*DIM_COLUMNS)
    joined = tgt.alias("t").join(src.alias("s"), on="member_id", how="full")
    hit = F.coalesce(F.col("s._hit"), F.lit(False))
    return joined.select(
        "member_id",
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in (*ATTRIBUTES, "updated_ts")],
    )


def state_from_current(current: DataFrame) -> DataFrame:
    """Merge state from a stored dimension: its rows rank below feed records
    with the same dates."""
    return current.select(
        "member_id", *ATTRIBUTES,
        F.lit(False).alias("from_feed"),
        F.lit(None).cast("timestamp_ntz").alias("src_ingestion_ts"),
        F.lit(None).cast("string").alias("src_file"),
        F.lit(None).cast("bigint").alias("src_line"),
    )


def staged_states(eligible_rows: DataFrame, *more: str) -> DataFrame:
    """Every eligible staged row in the columns of the merge state, and ``more``."""
    return eligible_rows.where(F.col("member_id").isNotNull()).select(
        "member_id", *ATTRIBUTES,
        F.lit(True).alias("from_feed"),
        F.col("ingestion_ts").cast("timestamp_ntz").alias("src_ingestion_ts"),
        F.col("source_file").alias("src_file"),
        F.col("line_no").alias("src_line"),
        *more,
    )


def candidates_from_staged(eligible_rows: DataFrame) -> DataFrame:
    """Eligible staged rows as merge candidates, best one per member."""
    return top_per_key(staged_states(eligible_rows), "member_id", descending(STATE_ORDER))


def merge_guarded(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Recency-guarded merge: a stored member is replaced only by a candidate
    that ranks strictly higher.  ``candidates`` must hold one row per member
    (see ``candidates_from_staged``).  Idempotent and order-independent."""
    joined = state.alias("a").join(candidates.alias("b"), on="member_id", how="full")
    take_b = F.col("a.from_feed").isNull() | (
        F.col("b.from_feed").isNotNull() & (_rank_key("b") > _rank_key("a"))
    )
    return joined.select(
        "member_id",
        *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in STATE_COLUMNS[1:]],
    )


def replay_guarded(state: DataFrame, eligible_rows: DataFrame, batches) -> DataFrame:
    """The guarded merge of each of ``batches`` into the state, in the given
    order; a batch may come more than once.

    Members don't depend on each other.  So each member's candidates, one a
    batch, are brought to its stored row once, and the merges follow one another
    there: the state is shuffled once, however many batches there are.
    """
    order = state.sparkSession.createDataFrame([*enumerate(batches)], "step int, batch_id string")
    rows = staged_states(eligible_rows, "batch_id")
    best = top_per_key(rows, ["member_id", "batch_id"], descending(STATE_ORDER)).join(F.broadcast(order), "batch_id")
    merges = best.groupBy("member_id").agg(F.collect_list(F.struct("step", F.struct(*STATE_COLUMNS[1:]).alias("row"))).alias("_merges"))

    def merged(stored, merge):
        rank = lambda row: F.struct(*[row[c] for c in STATE_ORDER])
        return F.when(stored.isNull() | (rank(merge["row"]) > rank(stored)), merge["row"]).otherwise(stored)

    joined = state.join(merges, "member_id", "full")
    stored = F.when(F.col("from_feed").isNotNull(), F.struct(*STATE_COLUMNS[1:]))
    last = F.coalesce(F.aggregate(F.array_sort("_merges"), stored, merged), stored)
    return joined.select("member_id", last.alias("_last")).select("member_id", "_last.*")


def finalize_state(state: DataFrame, as_of) -> DataFrame:
    """Rebuilt-dimension rows from a merge state: age and staleness are
    recomputed at the as-of date from the winner's dates."""
    return state.select(
        "member_id",
        *[
            age_at("dob", as_of).alias("age") if c == "age"
            else stale_at("flight_date", as_of).alias("stale_member") if c == "stale_member"
            else F.col(c)
            for c in ATTRIBUTES
        ],
        "from_feed",
    )


def rebuild(current: DataFrame, eligible_rows: DataFrame, as_of) -> DataFrame:
    """The dimension rebuilt from the stored table and every eligible staged
    record; later records win whatever order batches arrived in."""
    return finalize_state(merge_guarded(state_from_current(current), candidates_from_staged(eligible_rows)), as_of)


def refresh(current: DataFrame, as_of) -> DataFrame:
    """Bring age and staleness of stored members up to the as-of date."""
    return current.withColumns({"age": age_at("dob", as_of), "stale_member": stale_at("flight_date", as_of)})


def country_moves(current: DataFrame, latest_valid: DataFrame) -> DataFrame:
    """Members whose latest valid record is in another country than stored
    (NULL is a value of its own)."""
    new = latest_valid.select(
        "member_id",
        F.col("country").alias("new_country"),
        F.col("layout").alias("new_layout"),
        F.col("enrollment_date").alias("new_enrollment_date"),
    )
    old = current.select("member_id", F.col("country").alias("old_country"))
    return (
        old.join(new, "member_id", "inner")
        .where(~F.col("old_country").eqNullSafe(F.col("new_country")))
        .select("member_id", "old_country", "new_country", "new_layout", "new_enrollment_date")
    )
