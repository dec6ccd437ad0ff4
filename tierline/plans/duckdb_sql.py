"""DuckDB statements of what the named queries return.

Each constant is an independent statement of a query's result over the landed
tables registered as views under their own names, for as-of date 2024-07-01
and run timestamp 2024-07-01 00:00:00.  The test suite runs them in DuckDB and
compares the Spark results row for row.  They are written for clarity, not
speed, and share building blocks as common table expressions.
"""

_AS_OF = "DATE '2024-07-01'"
_RUN_TS = "TIMESTAMP '2024-07-01 00:00:00'"
_TIERS = "('PLT','GLD','SLV')"
_STATUSES = "('COMPLETED','PENDING','CANCELLED')"


def _clean(x):
    return f"NULLIF(trim({x}, ' '), '')"


def _code(x):
    return f"NULLIF(upper(trim({x}, ' ')), '')"


def _dt(x, shape, fmt):
    return f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN try_strptime({x}, '{fmt}')::DATE END)"


def _iso(x):
    return _dt(x, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def _ymd(x):
    return _dt(x, "[0-9]{8}", "%Y%m%d")


def _dmy(x):
    return _dt(x, "[0-9]{8}", "%d%m%Y")


def _slash(x):
    return _dt(x, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def _mdy(x):
    padded = f"(CASE WHEN length({x}) = 7 THEN '0' || {x} ELSE {x} END)"
    return _dt(padded, "[0-9]{8}", "%m%d%Y")


def _age(dob):
    n = f"(year({_AS_OF}) - year({dob}))"
    return f"CAST({n} - CASE WHEN ({dob} + to_years({n}))::DATE > {_AS_OF} THEN 1 ELSE 0 END AS BIGINT)"


def _stale(flight):
    return f"(date_diff('day', {flight}, {_AS_OF}) > 90)"


_LINEAGE = "load_batch_id AS batch_id, source_file, line_no, ingestion_ts"

# Each regional layout mapped to canonical columns before common cleaning.
NORMALIZED_USA_SQL = f"""
SELECT unique_id AS member_id, member_name, upper(tier_type) AS tier_code,
       {_iso('date_of_birth')} AS dob, {_iso('date_of_enrollment')} AS enrollment_date,
       {_iso('date_of_flight')} AS flight_date, 'USA' AS country, {_LINEAGE}
FROM members_usa"""

NORMALIZED_AUS_SQL = f"""
SELECT id AS member_id, name AS member_name, tier_code, CAST(NULL AS DATE) AS dob,
       {_mdy('enrollment_date')} AS enrollment_date, {_mdy('flight_date')} AS flight_date,
       'AUS' AS country, {_LINEAGE}
FROM members_aus"""

NORMALIZED_IND_SQL = f"""
SELECT id AS member_id, name AS member_name, tier_code, {_slash('dob')} AS dob,
       {_slash('enrollment_date')} AS enrollment_date, {_slash('flight_date')} AS flight_date,
       individual_or_corporate, 'IND' AS country, {_LINEAGE}
FROM members_ind"""

STAGED_FORMAL_SQL = f"""
SELECT {_clean('member_name')} AS member_name, {_clean('member_id')} AS member_id,
       {_ymd('enrollment_date_raw')} AS enrollment_date, {_ymd('flight_date_raw')} AS flight_date,
       {_code('tier_code')} AS tier_code, agent_name, state, {_code('country')} AS country,
       TRY_CAST(TRY_CAST(trim(post_code_raw, ' ') AS DECIMAL(38,0)) AS BIGINT) AS post_code,
       {_dmy('dob_raw')} AS dob, active_member,
       {_age(_dmy('dob_raw'))} AS age, {_stale(_ymd('flight_date_raw'))} AS stale_member,
       {_LINEAGE}
FROM members_formal"""

# Every member row of the four layouts, cleaned and derived.
STAGED_MEMBERS_SQL = f"""
WITH regional AS (
  SELECT 'usa' AS layout, member_id, member_name, tier_code, dob, enrollment_date, flight_date, country,
         CAST(NULL AS VARCHAR) AS individual_or_corporate, batch_id, source_file, line_no, ingestion_ts
  FROM ({NORMALIZED_USA_SQL})
  UNION ALL
  SELECT 'aus', member_id, member_name, tier_code, dob, enrollment_date, flight_date, country, NULL,
         batch_id, source_file, line_no, ingestion_ts FROM ({NORMALIZED_AUS_SQL})
  UNION ALL
  SELECT 'ind', member_id, member_name, tier_code, dob, enrollment_date, flight_date, country,
         individual_or_corporate, batch_id, source_file, line_no, ingestion_ts FROM ({NORMALIZED_IND_SQL})
)
SELECT layout, {_clean('member_id')} AS member_id, {_clean('member_name')} AS member_name,
       {_code('tier_code')} AS tier_code, dob, enrollment_date, flight_date, country, individual_or_corporate,
       CAST(NULL AS VARCHAR) AS agent_name, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS BIGINT) AS post_code,
       CAST(NULL AS VARCHAR) AS active_member, {_age('dob')} AS age, {_stale('flight_date')} AS stale_member,
       batch_id, source_file, line_no, ingestion_ts
FROM regional
UNION ALL
SELECT 'formal', member_id, member_name, tier_code, dob, enrollment_date, flight_date, country, NULL,
       agent_name, state, post_code, active_member, age, stale_member, batch_id, source_file, line_no, ingestion_ts
FROM ({STAGED_FORMAL_SQL})"""

_FLAGS = f"""
  member_id IS NULL AS dq_member_id_missing,
  member_name IS NULL AS dq_name_missing,
  enrollment_date IS NULL AS dq_enrollment_missing,
  coalesce(tier_code NOT IN {_TIERS}, true) AS dq_invalid_tier,
  coalesce(flight_date < enrollment_date, false) AS dq_flight_before_enrollment,
  coalesce(dob > {_AS_OF}, false) AS dq_future_dob"""

FLAGGED_MEMBERS_SQL = f"SELECT *, {_FLAGS} FROM ({STAGED_MEMBERS_SQL})"

ELIGIBLE_MEMBERS_SQL = f"""
SELECT * FROM ({STAGED_MEMBERS_SQL})
WHERE member_id IS NOT NULL AND member_name IS NOT NULL AND enrollment_date IS NOT NULL
  AND tier_code IN {_TIERS}
  AND (flight_date IS NULL OR flight_date >= enrollment_date)
  AND (dob IS NULL OR dob <= {_AS_OF})"""

_RANK = ("enrollment_date DESC NULLS LAST, flight_date DESC NULLS LAST, ingestion_ts DESC NULLS LAST, "
         "source_file DESC NULLS LAST, line_no DESC NULLS LAST")

LATEST_VALID_RECORD_SQL = f"""
SELECT member_id, layout, source_file, line_no, ingestion_ts, member_name, tier_code, country, enrollment_date,
       flight_date, dob, agent_name, state, post_code, active_member, age, stale_member
FROM ({ELIGIBLE_MEMBERS_SQL})
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {_RANK}) = 1"""

LATEST_RECORD_WINS_SQL = f"""
SELECT member_id, layout, source_file, line_no, ingestion_ts, member_name, tier_code, country, enrollment_date,
       flight_date, dob, age, stale_member
FROM ({STAGED_MEMBERS_SQL}) WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {_RANK}) = 1"""

CURRENT_MEMBERS_RANK_FIRST_SQL = f"""
WITH top AS (
  SELECT *, {_FLAGS} FROM ({STAGED_MEMBERS_SQL}) WHERE member_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {_RANK}) = 1)
SELECT member_id, layout, source_file, line_no, ingestion_ts, member_name, tier_code, country, enrollment_date,
       flight_date, dob, age, stale_member
FROM top
WHERE NOT (dq_member_id_missing OR dq_name_missing OR dq_enrollment_missing OR dq_invalid_tier
           OR dq_flight_before_enrollment OR dq_future_dob)"""

_ATTRS = ("member_name, enrollment_date, flight_date, tier_code, agent_name, state, country, post_code, dob, "
          "active_member, age, stale_member")

# The current dimension: the stored table upserted with latest valid records.
CURRENT_DIMENSION_SQL = f"""
SELECT s.member_id, {', '.join('s.' + a.strip() for a in _ATTRS.split(','))}, {_RUN_TS} AS updated_ts
FROM ({LATEST_VALID_RECORD_SQL}) s
UNION ALL
SELECT c.member_id, {', '.join('c.' + a.strip() for a in _ATTRS.split(','))}, c.updated_ts
FROM member_current c
WHERE c.member_id NOT IN (SELECT member_id FROM ({LATEST_VALID_RECORD_SQL}))"""

# Every record that may count for a member, and their order, best first.
_CANDIDATES = f"""
  SELECT member_id, {_ATTRS}, true AS from_feed, ingestion_ts, source_file, line_no
  FROM ({ELIGIBLE_MEMBERS_SQL})
  UNION ALL
  SELECT member_id, {_ATTRS}, false, NULL, NULL, NULL FROM member_current"""
_BEST_FIRST = ("enrollment_date DESC NULLS LAST, flight_date DESC NULLS LAST, from_feed DESC, "
               "ingestion_ts DESC NULLS LAST, source_file DESC NULLS LAST, line_no DESC NULLS LAST")

REBUILT_DIMENSION_SQL = f"""
WITH best AS (
  SELECT * FROM ({_CANDIDATES})
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {_BEST_FIRST}) = 1)
SELECT member_id, member_name, enrollment_date, flight_date, tier_code, agent_name, state, country, post_code, dob,
       active_member, {_age('dob')} AS age, {_stale('flight_date')} AS stale_member, from_feed
FROM best"""

MEMBER_HISTORY_SQL = f"""
WITH daily AS (
  SELECT * FROM ({_CANDIDATES})
  QUALIFY row_number() OVER (PARTITION BY member_id, enrollment_date ORDER BY {_BEST_FIRST}) = 1),
starts AS (
  SELECT member_id, enrollment_date AS valid_from, country, tier_code FROM daily
  WINDOW w AS (PARTITION BY member_id ORDER BY enrollment_date)
  QUALIFY row_number() OVER w = 1 OR country IS DISTINCT FROM lag(country) OVER w
          OR tier_code IS DISTINCT FROM lag(tier_code) OVER w)
SELECT member_id, valid_from, lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from) AS valid_to,
       country, tier_code
FROM starts"""

REFRESHED_DIMENSION_SQL = f"""
SELECT member_id, member_name, enrollment_date, flight_date, tier_code, agent_name, state, country, post_code, dob,
       active_member, {_age('dob')} AS age, {_stale('flight_date')} AS stale_member, updated_ts
FROM member_current"""

MEMBER_COUNTRY_MOVES_SQL = f"""
SELECT c.member_id, c.country AS old_country, v.country AS new_country, v.layout AS new_layout,
       v.enrollment_date AS new_enrollment_date
FROM member_current c JOIN ({LATEST_VALID_RECORD_SQL}) v ON c.member_id = v.member_id
WHERE c.country IS DISTINCT FROM v.country"""

# -- member quality ------------------------------------------------------------

_ROW = "layout, source_file, line_no, ingestion_ts"

MEMBER_QUALITY_FLAGS_SQL = f"""
SELECT {_ROW}, member_id, dq_member_id_missing, dq_name_missing, dq_enrollment_missing, dq_invalid_tier,
       dq_flight_before_enrollment, dq_future_dob
FROM ({FLAGGED_MEMBERS_SQL})"""

SPLIT_VALID_REJECTED_SQL = f"""
SELECT {_ROW}, member_id,
       CASE WHEN dq_member_id_missing OR dq_name_missing OR dq_enrollment_missing OR dq_invalid_tier
                 OR dq_flight_before_enrollment OR dq_future_dob THEN 'rejected' ELSE 'valid' END AS side
FROM ({FLAGGED_MEMBERS_SQL})"""

FILTER_ELIGIBLE_MEMBERS_SQL = f"""
SELECT {_ROW}, member_id, member_name, tier_code, enrollment_date, flight_date, dob, country
FROM ({ELIGIBLE_MEMBERS_SQL})"""

CHECK_INVALID_TIER_SQL = f"""
SELECT {_ROW}, member_id, tier_code FROM ({STAGED_MEMBERS_SQL})
WHERE tier_code IS NOT NULL AND tier_code NOT IN {_TIERS}"""

CHECK_FLIGHT_BEFORE_ENROLLMENT_SQL = f"""
SELECT {_ROW}, member_id, enrollment_date, flight_date FROM ({STAGED_MEMBERS_SQL})
WHERE flight_date IS NOT NULL AND enrollment_date IS NOT NULL AND flight_date < enrollment_date"""

CHECK_FUTURE_DOB_SQL = f"""
SELECT {_ROW}, member_id, dob FROM ({STAGED_MEMBERS_SQL}) WHERE dob > {_AS_OF}"""

CHECK_MISSING_MANDATORY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS missing_mandatory FROM ({STAGED_MEMBERS_SQL})
WHERE member_id IS NULL OR member_name IS NULL OR enrollment_date IS NULL"""

CHECK_DUPLICATE_MEMBERS_SQL = f"""
SELECT member_id, count(*) AS record_count FROM ({STAGED_MEMBERS_SQL})
GROUP BY member_id HAVING count(*) > 1"""

CHECK_DUPLICATES_IN_BATCH_SQL = f"""
SELECT layout, batch_id, member_id, count(*) AS record_count FROM ({STAGED_MEMBERS_SQL})
WHERE member_id IS NOT NULL GROUP BY layout, batch_id, member_id HAVING count(*) > 1"""

CHECK_INVALID_COUNTRY_SQL = f"""
SELECT {_ROW}, member_id, country FROM ({STAGED_MEMBERS_SQL})
WHERE {_code('country')} IS NULL
   OR {_code('country')} NOT IN (SELECT country_code FROM country_codes WHERE active)"""

_PRESENT = "(v IS NOT NULL AND trim(v, ' ') <> '' AND upper(trim(v, ' ')) <> 'NULL')"

CHECK_UNPARSEABLE_DATES_SQL = f"""
WITH f AS (
  SELECT 'usa' AS layout, source_file, line_no, ingestion_ts, 'dob' AS field, date_of_birth AS v,
         {_iso('date_of_birth')} AS d FROM members_usa
  UNION ALL SELECT 'usa', source_file, line_no, ingestion_ts, 'enrollment_date', date_of_enrollment,
         {_iso('date_of_enrollment')} FROM members_usa
  UNION ALL SELECT 'usa', source_file, line_no, ingestion_ts, 'flight_date', date_of_flight,
         {_iso('date_of_flight')} FROM members_usa
  UNION ALL SELECT 'aus', source_file, line_no, ingestion_ts, 'enrollment_date', enrollment_date,
         {_mdy('enrollment_date')} FROM members_aus
  UNION ALL SELECT 'aus', source_file, line_no, ingestion_ts, 'flight_date', flight_date,
         {_mdy('flight_date')} FROM members_aus
  UNION ALL SELECT 'ind', source_file, line_no, ingestion_ts, 'dob', dob, {_slash('dob')} FROM members_ind
  UNION ALL SELECT 'ind', source_file, line_no, ingestion_ts, 'enrollment_date', enrollment_date,
         {_slash('enrollment_date')} FROM members_ind
  UNION ALL SELECT 'ind', source_file, line_no, ingestion_ts, 'flight_date', flight_date,
         {_slash('flight_date')} FROM members_ind
  UNION ALL SELECT 'formal', source_file, line_no, ingestion_ts, 'dob', dob_raw, {_dmy('dob_raw')} FROM members_formal
  UNION ALL SELECT 'formal', source_file, line_no, ingestion_ts, 'enrollment_date', enrollment_date_raw,
         {_ymd('enrollment_date_raw')} FROM members_formal
  UNION ALL SELECT 'formal', source_file, line_no, ingestion_ts, 'flight_date', flight_date_raw,
         {_ymd('flight_date_raw')} FROM members_formal)
SELECT layout, source_file, line_no, ingestion_ts, field, v AS raw_value FROM f WHERE {_PRESENT} AND d IS NULL"""

REJECT_REASON_COUNTS_SQL = f"""
WITH f AS ({FLAGGED_MEMBERS_SQL}),
l AS (
  SELECT layout, 'dq_member_id_missing' AS reason FROM f WHERE dq_member_id_missing
  UNION ALL SELECT layout, 'dq_name_missing' FROM f WHERE dq_name_missing
  UNION ALL SELECT layout, 'dq_enrollment_missing' FROM f WHERE dq_enrollment_missing
  UNION ALL SELECT layout, 'dq_invalid_tier' FROM f WHERE dq_invalid_tier
  UNION ALL SELECT layout, 'dq_flight_before_enrollment' FROM f WHERE dq_flight_before_enrollment
  UNION ALL SELECT layout, 'dq_future_dob' FROM f WHERE dq_future_dob)
SELECT layout, reason, count(*) AS rows FROM l GROUP BY layout, reason"""

DERIVE_AGE_SQL = f"""
SELECT DISTINCT dob, {_age('dob')} AS age FROM ({STAGED_MEMBERS_SQL}) WHERE dob IS NOT NULL"""

DERIVE_STALE_SQL = f"""
SELECT DISTINCT flight_date, {_stale('flight_date')} AS stale_member FROM ({STAGED_MEMBERS_SQL})
WHERE flight_date IS NOT NULL"""

STALE_STATUS_LABEL_SQL = f"""
SELECT {_ROW}, flight_date,
       CASE WHEN stale_member IS NULL THEN 'UNKNOWN' WHEN stale_member THEN 'STALE' ELSE 'ACTIVE' END AS stale_status
FROM ({STAGED_MEMBERS_SQL})"""

STANDARDIZE_TEXT_SQL = f"""
SELECT 'usa' AS layout, source_file, line_no, ingestion_ts, {_clean('member_name')} AS member_name,
       {_code('tier_type')} AS tier_code FROM members_usa
UNION ALL SELECT 'aus', source_file, line_no, ingestion_ts, {_clean('name')}, {_code('tier_code')} FROM members_aus
UNION ALL SELECT 'ind', source_file, line_no, ingestion_ts, {_clean('name')}, {_code('tier_code')} FROM members_ind"""

AUDIT_COLUMNS_SQL = f"""
SELECT source_file, line_no, load_batch_id AS batch_id, '20240701' AS run_batch_id, {_RUN_TS} AS run_ts
FROM members_usa"""

# -- redemptions -------------------------------------------------------------------

FLAT_DOCS_SQL = f"""
SELECT {_clean('d.member_id')} AS member_id, {_ymd('d.feed_date')} AS feed_date,
       {_clean('r.txn_id')} AS txn_id, {_ymd('r.txn_date')} AS txn_date, r.partner AS partner,
       r.miles_redeemed AS miles_redeemed, {_code('r.status')} AS status,
       d.source_file, d.line_no, d.ingestion_ts, d.load_batch_id AS batch_id, r.pos AS pos
FROM redemption_docs d
LEFT JOIN LATERAL (
  SELECT u.e.txn_id, u.e.txn_date, u.e.partner, u.e.miles_redeemed, u.e.status, u.pos
  FROM (SELECT unnest(d.redemptions) AS e, generate_subscripts(d.redemptions, 1) - 1 AS pos) u
) r ON true"""

_JTEXT = "json_extract_string"

FLAT_PARTNER_SQL = f"""
WITH docs AS (
  SELECT source_file, line_no, ingestion_ts, value::JSON AS j
  FROM redemption_json WHERE regexp_matches(value, '^\\s*\\{{') AND json_valid(value)),
el AS (
  SELECT source_file, line_no, ingestion_ts, j, unnest(json_extract(j, '$.redemptions[*]')) AS e,
         generate_subscripts(json_extract(j, '$.redemptions[*]'), 1) - 1 AS pos
  FROM docs WHERE json_type(j, '$.redemptions') = 'ARRAY')
SELECT {_clean(f"{_JTEXT}(j, '$.member_id')")} AS member_id,
       {_ymd(f"{_JTEXT}(j, '$.feed_date')")} AS feed_date,
       {_clean(f"{_JTEXT}(e, '$.txn_id')")} AS txn_id,
       {_ymd(f"{_JTEXT}(e, '$.txn_date')")} AS txn_date,
       {_JTEXT}(e, '$.partner') AS partner,
       CASE WHEN regexp_full_match({_JTEXT}(e, '$.miles_redeemed'), '-?[0-9]+')
            THEN TRY_CAST({_JTEXT}(e, '$.miles_redeemed') AS BIGINT) END AS miles_redeemed,
       {_code(f"{_JTEXT}(e, '$.status')")} AS status,
       source_file, line_no, ingestion_ts, regexp_extract(source_file, '/([0-9]{{8}})/', 1) AS batch_id, pos
FROM el
WHERE {_clean(f"{_JTEXT}(e, '$.txn_id')")} IS NOT NULL"""

_TXN = "member_id, feed_date, txn_id, txn_date, partner, miles_redeemed, status"

FACT_SQL = f"""
SELECT {_TXN}, 'redemptions' AS feed, source_file, line_no, ingestion_ts, batch_id, pos
FROM ({FLAT_DOCS_SQL}) WHERE txn_id IS NOT NULL
UNION ALL
SELECT {_TXN}, 'partner_api', source_file, line_no, ingestion_ts, batch_id, pos FROM ({FLAT_PARTNER_SQL})"""

FLATTEN_REDEMPTIONS_OUTER_SQL = f"SELECT {_TXN} FROM ({FLAT_DOCS_SQL})"
FLATTEN_REDEMPTIONS_VARIANT_SQL = f"SELECT {_TXN} FROM ({FLAT_PARTNER_SQL})"
LOAD_REDEMPTION_FACT_SQL = f"SELECT {_TXN}, feed, source_file, line_no FROM ({FACT_SQL})"

CAPTURE_CORRUPT_REDEMPTION_LINES_SQL = """
SELECT source_file, line_no, ingestion_ts, value FROM redemption_json
WHERE NOT (regexp_matches(value, '^\\s*\\{') AND json_valid(value))"""

CHECK_NEGATIVE_MILES_SQL = f"""
SELECT txn_id, member_id, feed, source_file, line_no, miles_redeemed FROM ({FACT_SQL}) WHERE miles_redeemed < 0"""

CHECK_DUPLICATE_TXNS_SQL = f"""
SELECT txn_id, count(*) AS record_count FROM ({FACT_SQL}) GROUP BY txn_id HAVING count(*) > 1"""

CHECK_UNKNOWN_STATUSES_SQL = f"""
SELECT DISTINCT status FROM ({FACT_SQL}) WHERE status IS NOT NULL AND status NOT IN {_STATUSES}"""

CHECK_ORPHAN_REDEMPTIONS_SQL = f"""
SELECT {_TXN}, feed FROM ({FACT_SQL}) f
WHERE f.member_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM ({CURRENT_DIMENSION_SQL}) m WHERE m.member_id = f.member_id)"""

ENRICH_REDEMPTIONS_SQL = f"""
SELECT f.member_id, m.member_name, m.country, m.tier_code, f.txn_id, f.txn_date, f.partner, f.miles_redeemed,
       f.status
FROM ({FACT_SQL}) f JOIN ({CURRENT_DIMENSION_SQL}) m ON f.member_id = m.member_id"""

REDEMPTIONS_AT_TXN_DATE_SQL = f"""
SELECT f.txn_id, f.member_id, f.txn_date, f.partner, f.miles_redeemed, f.status, f.feed, f.source_file, f.line_no,
       h.country, h.tier_code, h.valid_from
FROM ({FACT_SQL}) f LEFT JOIN ({MEMBER_HISTORY_SQL}) h
  ON f.member_id = h.member_id AND f.txn_date >= h.valid_from AND (h.valid_to IS NULL OR f.txn_date < h.valid_to)"""


def _judged_redemptions(members: str) -> str:
    """Flattened redemptions with the rules they break when ``members`` are known."""
    return f"""
WITH d AS ({FLAT_DOCS_SQL}),
r AS (
  SELECT d.*,
    CASE WHEN txn_id IS NULL THEN NULL
         ELSE row_number() OVER (PARTITION BY txn_id ORDER BY ingestion_ts, source_file, line_no, pos) END AS copy_no,
    member_id IN (SELECT member_id FROM ({members})) AS known
  FROM d)
SELECT {_TXN}, source_file, line_no, ingestion_ts, pos,
  NULLIF(concat_ws(',',
    CASE WHEN txn_id IS NULL THEN 'missing_txn_id' END,
    CASE WHEN member_id IS NULL THEN 'missing_member_id' END,
    CASE WHEN feed_date IS NULL THEN 'missing_feed_date' END,
    CASE WHEN miles_redeemed IS NULL OR miles_redeemed < 0 THEN 'invalid_miles' END,
    CASE WHEN status IS NULL OR status NOT IN {_STATUSES} THEN 'bad_status' END,
    CASE WHEN NOT coalesce(known, false) THEN 'orphan_member' END,
    CASE WHEN copy_no > 1 THEN 'duplicate_txn_id' END), '') AS rejection_reason
FROM r"""


QUARANTINE_REDEMPTIONS_SQL = f"SELECT * EXCLUDE (pos) FROM ({_judged_redemptions(CURRENT_DIMENSION_SQL)})"

SETTLED_REDEMPTIONS_SQL = f"""
WITH j AS ({_judged_redemptions(CURRENT_DIMENSION_SQL)}),
r AS (
  SELECT * FROM j WHERE rejection_reason = 'duplicate_txn_id' AND status IN ('COMPLETED', 'CANCELLED')
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingestion_ts DESC, source_file DESC, line_no DESC, pos DESC) = 1)
SELECT a.txn_id, a.member_id, a.status AS old_status, r.status AS new_status, r.source_file, r.line_no, r.ingestion_ts
FROM j a JOIN r ON a.txn_id = r.txn_id WHERE a.rejection_reason IS NULL AND a.status <> r.status"""

RELEASED_ORPHANS_SQL = f"""
SELECT txn_id, member_id, feed_date, txn_date, partner, miles_redeemed, status, source_file, line_no, ingestion_ts
FROM ({_judged_redemptions('SELECT member_id FROM member_current')})
WHERE rejection_reason = 'orphan_member' AND member_id IN (SELECT member_id FROM ({CURRENT_DIMENSION_SQL}))"""

REDEMPTION_REJECT_COUNTS_SQL = f"""
SELECT reason, count(*) AS rows
FROM (SELECT unnest(string_split(rejection_reason, ',')) AS reason FROM ({QUARANTINE_REDEMPTIONS_SQL})
      WHERE rejection_reason IS NOT NULL)
GROUP BY reason"""

FILE_QUALITY_METRICS_SQL = f"""
WITH l AS (
  SELECT source_file, (regexp_matches(value, '^\\s*\\{{') AND json_valid(value)) AS ok, value FROM redemption_json),
e AS (
  SELECT source_file, unnest(json_extract(value::JSON, '$.redemptions[*]')) AS el
  FROM l WHERE ok AND json_type(value::JSON, '$.redemptions') = 'ARRAY'),
t AS (
  SELECT source_file, count(*) AS txns,
         count(*) FILTER (WHERE {_clean(f"{_JTEXT}(el, '$.txn_id')")} IS NULL) AS txns_without_id
  FROM e GROUP BY source_file),
f AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS corrupt_lines FROM l GROUP BY 1)
SELECT f.source_file, f.lines, f.corrupt_lines, coalesce(t.txns, 0) AS txns,
       coalesce(t.txns_without_id, 0) AS txns_without_id,
       coalesce(t.txns, 0) - coalesce(t.txns_without_id, 0) AS loaded_txns
FROM f LEFT JOIN t USING (source_file)"""

# -- reports -----------------------------------------------------------------

MEMBERS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS members FROM ({CURRENT_DIMENSION_SQL}) GROUP BY country
ORDER BY country ASC NULLS LAST"""

MILES_BY_COUNTRY_TIER_SQL = f"""
SELECT m.country, m.tier_code, count(DISTINCT f.member_id) AS members,
       CAST(sum(f.miles_redeemed) AS BIGINT) AS total_miles
FROM ({FACT_SQL}) f JOIN ({CURRENT_DIMENSION_SQL}) m ON f.member_id = m.member_id
GROUP BY m.country, m.tier_code ORDER BY m.country ASC NULLS LAST, m.tier_code ASC NULLS LAST"""

STALE_MEMBERS_BY_COUNTRY_SQL = f"""
SELECT country,
       CASE WHEN flight_date IS NULL THEN 'UNKNOWN' WHEN {_stale('flight_date')} THEN 'STALE' ELSE 'ACTIVE' END
         AS stale_status,
       count(*) AS members
FROM ({CURRENT_DIMENSION_SQL}) GROUP BY ALL"""

MEMBER_KEY_SKEW_SQL = f"""
WITH c AS (
  SELECT {_clean('member_id')} AS member_id, count(*) AS rows FROM redemption_docs GROUP BY 1)
SELECT member_id, rows, rows / (SELECT count(*) FROM redemption_docs)::DOUBLE AS share
FROM c WHERE member_id IS NOT NULL ORDER BY rows DESC, member_id LIMIT 10"""

PENDING_FEED_FILES_SQL = """
WITH files AS (
  SELECT source_file, count(*) AS rows FROM (
    SELECT source_file FROM members_usa UNION ALL SELECT source_file FROM members_aus
    UNION ALL SELECT source_file FROM members_ind UNION ALL SELECT source_file FROM members_formal
    UNION ALL SELECT source_file FROM redemption_docs UNION ALL SELECT source_file FROM redemption_json)
  GROUP BY source_file),
last AS (
  SELECT source_file, status FROM load_log
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY started_ts DESC, attempt_id DESC) = 1)
SELECT f.source_file, regexp_extract(f.source_file, 'landing/([^/]+)/', 1) AS feed,
       regexp_extract(f.source_file, '/([0-9]{8})/', 1) AS batch_id, l.status AS last_status, f.rows
FROM files f LEFT JOIN last l USING (source_file)
WHERE f.source_file NOT IN (SELECT source_file FROM load_log WHERE status = 'SUCCEEDED')"""

MEMBER_TIER_CHANGES_SQL = f"""
SELECT c.member_id, c.tier_code AS old_tier, v.tier_code AS new_tier, v.layout AS new_layout,
       v.enrollment_date AS new_enrollment_date
FROM member_current c JOIN ({LATEST_VALID_RECORD_SQL}) v ON c.member_id = v.member_id
WHERE c.tier_code IS DISTINCT FROM v.tier_code"""

REDEMPTIONS_BY_PARTNER_MONTH_SQL = f"""
SELECT {_code('partner')} AS partner, date_trunc('month', txn_date)::DATE AS txn_month, count(*) AS txns,
       count(DISTINCT member_id) AS members, CAST(sum(miles_redeemed) AS BIGINT) AS total_miles
FROM ({QUARANTINE_REDEMPTIONS_SQL}) WHERE rejection_reason IS NULL
GROUP BY ALL"""

STALE_MEMBERS_REPORT_SQL = f"""
SELECT country, tier_code, count(*) AS stale_members,
       round(avg(date_diff('day', flight_date, {_AS_OF})), 1) AS avg_days_since_flight,
       CAST(max(date_diff('day', flight_date, {_AS_OF})) AS BIGINT) AS max_days_since_flight
FROM ({CURRENT_DIMENSION_SQL}) WHERE {_stale('flight_date')}
GROUP BY ALL"""

MEMBER_IDENTITY_CONFLICTS_SQL = f"""
SELECT member_id, count(DISTINCT regexp_replace(trim(upper(member_name), ' '), ' +', ' ', 'g')) AS names,
       count(DISTINCT dob) AS birth_dates
FROM ({_CANDIDATES}) GROUP BY member_id HAVING names > 1 OR birth_dates > 1"""

MISSING_FEED_DAYS_SQL = """
WITH files AS (
  SELECT 'usa' AS feed, source_file FROM members_usa UNION ALL SELECT 'aus', source_file FROM members_aus
  UNION ALL SELECT 'ind', source_file FROM members_ind UNION ALL SELECT 'formal', source_file FROM members_formal
  UNION ALL SELECT 'redemptions', source_file FROM redemption_docs
  UNION ALL SELECT 'partner_api', source_file FROM redemption_json),
days AS (
  SELECT DISTINCT feed, try_strptime(regexp_extract(source_file, '/([0-9]{8})/', 1), '%Y%m%d')::DATE AS day FROM files),
period AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days),
missing AS (
  SELECT f.feed, p.day FROM period p, (SELECT DISTINCT feed FROM files) f
  WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.feed = f.feed AND d.day = p.day)),
runs AS (
  SELECT feed, day, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INTEGER AS run FROM missing)
SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM runs GROUP BY feed, run"""
