"""Redemption feeds: flattening, the fact table, enrichment and quarantine.

Two channels feed the fact: the typed nested feed (an array of transaction
structs per member and feed date) and raw partner JSON lines, which are read
schemaless through Spark's VARIANT type.  Flattening is a narrow generator
(``posexplode``), so it never shuffles, whatever the member skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.codes import REDEMPTION_RULES, STATUSES
from tierline.functions.dates import compact_ymd_date
from tierline.functions.derive import folder_batch
from tierline.functions.text import blank_to_null, clean_code
from tierline.operators.skew import join_spreading_hot_keys

# Flattened transaction columns, in order.
TXN_COLUMNS = ("member_id", "feed_date", "txn_id", "txn_date", "partner", "miles_redeemed", "status")

# Fact columns with the originating feed row.
FACT_COLUMNS = (*TXN_COLUMNS, "feed", "source_file", "line_no")

# The fixed schema of the nested redemption document.
DOC_SCHEMA = (
    "member_id string, feed_date string, "
    "redemptions array<struct<txn_id:string,txn_date:string,partner:string,miles_redeemed:bigint,status:string>>"
)

_INTEGER_TEXT = r"^-?[0-9]+$"


def flatten_outer(docs: DataFrame) -> DataFrame:
    """One row per transaction of each document; a document whose array is
    NULL or empty gives one row with NULL transaction fields.

    Besides the transaction columns the result carries lineage: source_file,
    line_no, ingestion_ts, batch_id (the landing batch) and ``pos``, the
    element's position in its array.
    """
    batch = F.col("load_batch_id") if "load_batch_id" in docs.columns else folder_batch("source_file")
    exploded = docs.select(
        blank_to_null("member_id").alias("member_id"),
        compact_ymd_date("feed_date").alias("feed_date"),
        F.posexplode_outer("redemptions").alias("pos", "r"),
        "source_file", "line_no", "ingestion_ts", batch.alias("batch_id"),
    )
    return exploded.select(
        "member_id",
        "feed_date",
        blank_to_null("r.txn_id").alias("txn_id"),
        compact_ymd_date("r.txn_date").alias("txn_date"),
        F.col("r.partner").alias("partner"),
        F.col("r.miles_redeemed").alias("miles_redeemed"),
        clean_code("r.status").alias("status"),
        "source_file", "line_no", "ingestion_ts", "batch_id", "pos",
    )


def is_json_object(text) -> Column:
    """True when the text is one complete, well-formed JSON object.

    As the only element of an array nothing may follow it, and as the only
    value of an object it may not close that object early.  Repeated keys and
    large documents are well-formed.
    """
    t = F.col(text) if isinstance(text, str) else text
    alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1)
    return F.coalesce(t.rlike(r"^\s*\{") & alone, F.lit(False))


def flatten_variant(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Transactions from schemaless partner JSON lines, by path.

    Lines that are not JSON objects, absent/null/empty arrays and elements
    without a usable ``txn_id`` give no row.  Miles are kept when they are a
    JSON integer or a string holding one.  Lineage columns as in
    ``flatten_outer``; the batch is the file's date folder.
    """
    # Elements stay JSON text, so 7000.0 does not pass for an integer.
    document = F.from_json(value_col, "member_id string, feed_date string, redemptions array<string>")
    parsed = lines.where(is_json_object(value_col)).select(document.alias("v"), "source_file", "line_no", "ingestion_ts")
    exploded = parsed.select(
        blank_to_null(F.col("v.member_id")).alias("member_id"),
        compact_ymd_date(F.col("v.feed_date")).alias("feed_date"),
        F.posexplode("v.redemptions").alias("pos", "e"),
        "source_file", "line_no", "ingestion_ts",
    )

    def field(name: str) -> Column:
        return F.get_json_object("e", f"$.{name}")

    miles_text = field("miles_redeemed")
    out = exploded.select(
        "member_id",
        "feed_date",
        blank_to_null(field("txn_id")).alias("txn_id"),
        compact_ymd_date(field("txn_date")).alias("txn_date"),
        field("partner").alias("partner"),
        F.when(miles_text.rlike(_INTEGER_TEXT), miles_text.try_cast("bigint")).alias("miles_redeemed"),
        clean_code(field("status")).alias("status"),
        "source_file", "line_no", "ingestion_ts",
        folder_batch("source_file").alias("batch_id"),
        "pos",
    )
    return out.where(F.col("txn_id").isNotNull())


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw JSON lines read with the fixed document schema.

    Lines that are not well-formed JSON objects keep their text in
    ``corrupt_record`` and give NULL fields; valid objects never count as
    corrupt, whatever their content (a miles value of the wrong type is NULL).
    """
    doc = F.from_json(F.col(value_col), DOC_SCHEMA, {"mode": "PERMISSIVE"})
    ok = is_json_object(value_col)
    return lines.select(
        "*",
        F.when(ok, doc.getField("member_id")).alias("member_id"),
        F.when(ok, doc.getField("feed_date")).alias("feed_date"),
        F.when(ok, doc.getField("redemptions")).alias("redemptions"),
        F.when(~ok, F.col(value_col)).alias("corrupt_record"),
    )


def corrupt_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw lines that are not complete, well-formed JSON objects."""
    return lines.where(~is_json_object(value_col))


def fact_rows(docs: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """The redemption fact: typed-feed transactions with an id plus partner
    transactions with an id.  Copies and repeated ids are kept."""
    a = flatten_outer(docs).where(F.col("txn_id").isNotNull()).withColumn("feed", F.lit("redemptions"))
    b = flatten_variant(partner_lines).withColumn("feed", F.lit("partner_api"))
    cols = (*FACT_COLUMNS, "ingestion_ts", "batch_id", "pos")
    return a.select(*cols).unionByName(b.select(*cols))


def document_members(docs: DataFrame, partner_lines: DataFrame = None) -> DataFrame:
    """The ``member_id`` of every feed document.  How transactions are spread over
    members can be read off it without flattening or storing them."""
    ids = docs.select(blank_to_null("member_id").alias("member_id"))
    if partner_lines is None:
        return ids
    return ids.unionByName(partner_lines.select(blank_to_null(F.get_json_object("value", "$.member_id")).alias("member_id")))


def enrich(fact: DataFrame, dim: DataFrame, hot=None) -> DataFrame:
    """Each transaction with its member's current name, country and tier;
    transactions without a current member drop out.

    The fact is skewed on member_id (one pooled account can carry a large
    share of rows); the dimension has one row per member.  NULL ids cannot
    match, so they are removed before the join instead of being shuffled into
    one partition, and hot ids are salted over several tasks
    (see ``tierline.operators.skew``).
    """
    members = dim.select("member_id", "member_name", "country", "tier_code")
    keyed = fact.where(F.col("member_id").isNotNull())
    return (
        join_spreading_hot_keys(keyed, members, "member_id", "inner", hot)
        .select("member_id", "member_name", "country", "tier_code",
                "txn_id", "txn_date", "partner", "miles_redeemed", "status")
    )


def orphans(fact: DataFrame, dim: DataFrame, hot=None) -> DataFrame:
    """Fact rows whose member is NULL or not in the dimension.  The anti join
    spreads NULL and hot ids over many tasks."""
    return join_spreading_hot_keys(fact, dim.select("member_id"), "member_id", "left_anti", hot).select(*fact.columns)


def negative_miles(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("miles_redeemed") < 0)


def duplicate_txns(fact: DataFrame) -> DataFrame:
    """Transaction ids in more than one fact row (partial aggregation)."""
    return (
        fact.where(F.col("txn_id").isNotNull())
        .groupBy("txn_id").agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def unknown_statuses(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)).select("status").distinct()


# Copies of one transaction id are ordered by this key; the first is kept.
COPY_ORDER = ("ingestion_ts", "source_file", "line_no", "pos")


def first_copies(rows: DataFrame) -> DataFrame:
    """``txn_id`` and the COPY_ORDER columns of the first copy of each non-NULL id."""
    firsts = rows.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(F.min(F.struct(*COPY_ORDER)).alias("first"))
    return firsts.select("txn_id", "first.*")


def numbered(flat: DataFrame) -> DataFrame:
    """Flattened rows with a ``row_id``, which tells exact copies apart.  Store
    them before use: the numbers are only fixed once written."""
    return flat.withColumn("row_id", F.monotonically_increasing_id())


def first_copy_rows(rows: DataFrame, stored: DataFrame = None) -> DataFrame:
    """The ``row_id`` of exactly one row per non-NULL txn_id, the first under
    COPY_ORDER.

    ``rows`` must carry a fixed ``row_id`` (see ``numbered``).  The first row of
    each id comes from a partial ``min`` aggregate, combined in every task, so a
    hot id costs one small row a task.

    ``stored`` holds first copies loaded before (see ``first_copies``); an id
    whose first copy is among them has none in ``rows``.
    """
    order = F.struct(*COPY_ORDER)
    firsts = rows.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(F.min(F.struct(order.alias("order"), "row_id")).alias("first"))
    if stored is not None:
        earlier = stored.select("txn_id", order.alias("_earlier"))
        firsts = firsts.join(earlier.join(firsts, "txn_id").where(F.col("_earlier") <= F.col("first.order")), "txn_id", "left_anti")
    return firsts.select("first.row_id")


def first_copy_flag(rows: DataFrame, stored: DataFrame = None) -> DataFrame:
    """Adds ``is_first_copy``: true for the rows of ``first_copy_rows``, NULL for
    rows without an id."""
    marked = rows.join(first_copy_rows(rows, stored).withColumn("_first", F.lit(True)), "row_id", "left")
    flag = F.when(F.col("txn_id").isNotNull(), F.coalesce("_first", F.lit(False)))
    return marked.select(*rows.columns, flag.alias("is_first_copy"))


def with_marks(rows: DataFrame, dim: DataFrame, stored: DataFrame = None) -> DataFrame:
    """Adds ``is_first_copy`` (see ``first_copy_flag``) and ``is_member``: whether ``dim`` has the row's member.  A member
    that stands there several times repeats its rows, as in a join.

    Both are found out for ids alone.  Whole rows are shuffled once, in blocks of
    256 neighbours: these have most values in common, so they take far less space
    together than dealt one by one.
    """
    ids = rows.where(F.col("member_id").isNotNull()).select("member_id", "row_id")
    members = join_spreading_hot_keys(ids, dim.select("member_id"), "member_id", "inner")
    marks = first_copy_rows(rows, stored).select(F.col("row_id").alias("first")).unionByName(members.select(F.col("row_id").alias("member")), allowMissingColumns=True)

    def block(row_id: Column) -> Column:
        return F.shiftright(row_id, 8).alias("_block")

    blocks = marks.groupBy(block(F.coalesce("first", "member"))).agg(F.collect_list("first").alias("_firsts"), F.collect_list("member").alias("_members"))
    times = F.size(F.filter(F.coalesce("_members", F.array().cast("array<bigint>")), lambda x: x == F.col("row_id")))
    first = F.when(F.col("txn_id").isNotNull(), F.coalesce(F.array_contains("_firsts", F.col("row_id")), F.lit(False)))
    marked = rows.withColumn("_block", block(F.col("row_id"))).join(blocks, "_block", "left").select(*rows.columns, first.alias("is_first_copy"), times.alias("_times"))
    repeated = F.explode(F.array_repeat(F.col("_times") > 0, F.greatest("_times", F.lit(1))))
    return marked.select(*rows.columns, "is_first_copy", repeated.alias("is_member"))


def redemption_rules(dim_member_known: Column) -> dict:
    """Rejection rules over flattened rows; ``dim_member_known`` is true when
    the row's member is in the current dimension."""
    miles = F.col("miles_redeemed")
    status = F.col("status")
    return {
        "missing_txn_id": F.col("txn_id").isNull(),
        "missing_member_id": F.col("member_id").isNull(),
        "missing_feed_date": F.col("feed_date").isNull(),
        "invalid_miles": miles.isNull() | (miles < 0),
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "orphan_member": ~dim_member_known,
        "duplicate_txn_id": F.coalesce(~F.col("is_first_copy"), F.lit(False)),
    }


def quarantine(flat: DataFrame, dim: DataFrame, stored: DataFrame = None) -> DataFrame:
    """Every flattened transaction with ``rejection_reason``: the broken rules
    in rule order, comma-separated; NULL when accepted.

    ``flat`` must carry a fixed ``row_id`` (see ``numbered``).  ``stored`` holds
    the first copies of transactions loaded before; batches are expected in the
    order of their files, as a transaction accepted from a later file is not
    judged again when an earlier file arrives.
    """
    rules = redemption_rules(F.col("is_member"))
    reason = F.nullif(F.concat_ws(",", *[F.when(rules[n], F.lit(n)) for n in REDEMPTION_RULES]), F.lit(""))
    return with_marks(flat, dim, stored).select(*flat.columns, reason.alias("rejection_reason"))


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per broken rule; a row breaking two rules counts under both."""
    exploded = quarantined.where(F.col("rejection_reason").isNotNull()).select(
        F.explode(F.split("rejection_reason", ",")).alias("reason")
    )
    return exploded.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
