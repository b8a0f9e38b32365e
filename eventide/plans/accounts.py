"""Account index jobs: bulk load, lookups, searches, aggregations and anonymisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import search as S
from eventide.operators.bulk import bulk_actions, bulk_load, bulk_report
from eventide.operators.relational import top_ranked
from eventide.session import prepare, work_dir
from eventide.sources.tables import read_table


def load_accounts(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """The account index: a loaded one from ``index_dir``, or else straight from the bulk files."""
    prepare(spark)
    if index_dir:
        return spark.read.parquet(f"{index_dir}/docs")
    return bulk_load(read_table(spark, data_dir, "bulk_lines"))


def account_bulk_load(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Load the bulk files into a new account index (Parquet) and return what it holds.

    Files are in order of ids and carry a Bloom filter of them, so a lookup reads only
    the parts that may hold its ids; the other account jobs take the same ``index_dir``. The
    load's report (documents held, failed actions) is written beside the documents.
    """
    prepare(spark)
    out = index_dir or work_dir(spark, "account-index")
    lines = read_table(spark, data_dir, "bulk_lines")
    actions = bulk_actions(lines).persist()
    bulk_load(lines, actions).sortWithinPartitions("doc_id").write.option(
        "parquet.bloom.filter.enabled#doc_id", "true").parquet(f"{out}/docs")
    bulk_report(lines, actions).write.json(f"{out}/report")
    actions.unpersist()
    return spark.read.parquet(f"{out}/docs")


def account_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents held and failed actions of a bulk load."""
    prepare(spark)
    return bulk_report(read_table(spark, data_dir, "bulk_lines"))


# The bulk load rule in DuckDB: skip blank lines, pair each action with the next
# non-blank line, keep valid documents, last index wins else the first action.
ACCOUNTS_CTE = """
nb AS (SELECT file_id, line_no, line FROM bulk_lines WHERE trim(line) <> ''),
k AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND len(json_keys(line)) = 1
                  AND json_keys(line)[1] IN ('index', 'create')
                  AND json_extract_string(line, '$.' || json_keys(line)[1] || '._id') IS NOT NULL
             THEN json_keys(line)[1] END AS kind
  FROM nb
),
n AS (SELECT *, lead(line) OVER w AS next_line, lead(kind) OVER w AS next_kind FROM k
      WINDOW w AS (PARTITION BY file_id ORDER BY line_no)),
acts AS (
  SELECT file_id, line_no, kind, json_extract_string(line, '$.' || kind || '._id') AS doc_id, next_line AS doc
  FROM n WHERE kind IS NOT NULL AND next_line IS NOT NULL AND next_kind IS NULL
    AND json_valid(next_line) AND json_type(next_line) = 'OBJECT'
),
pick AS (
  SELECT doc_id, coalesce(max_by(doc, [file_id, line_no]) FILTER (WHERE kind = 'index'),
                          min_by(doc, [file_id, line_no])) AS doc FROM acts GROUP BY doc_id
),
accounts AS (
  SELECT doc_id,
    TRY_CAST(json_extract_string(doc, '$.account_number') AS BIGINT) AS account_number,
    TRY_CAST(json_extract_string(doc, '$.balance') AS BIGINT) AS balance,
    json_extract_string(doc, '$.firstname') AS firstname, json_extract_string(doc, '$.lastname') AS lastname,
    TRY_CAST(json_extract_string(doc, '$.age') AS BIGINT) AS age, json_extract_string(doc, '$.gender') AS gender,
    json_extract_string(doc, '$.address') AS address, json_extract_string(doc, '$.employer') AS employer,
    json_extract_string(doc, '$.email') AS email, json_extract_string(doc, '$.city') AS city,
    json_extract_string(doc, '$.state') AS state
  FROM pick
)"""

ACCOUNT_LOAD_REPORT_SQL = f"""WITH {ACCOUNTS_CTE},
all_acts AS (
  SELECT file_id, line_no, kind, json_extract_string(line, '$.' || kind || '._id') AS doc_id,
         CASE WHEN next_line IS NOT NULL AND next_kind IS NULL AND json_valid(next_line)
              THEN json_type(next_line) = 'OBJECT' ELSE false END AS has_doc
  FROM n WHERE kind IS NOT NULL
),
firsts AS (SELECT doc_id, min([file_id, line_no]) AS f FROM all_acts WHERE has_doc GROUP BY doc_id)
SELECT count(DISTINCT CASE WHEN has_doc THEN doc_id END) AS n_docs,
       count(*) FILTER (WHERE NOT has_doc OR (kind = 'create' AND [file_id, line_no] > f)) AS n_failed_actions,
       count(*) AS n_actions
FROM all_acts LEFT JOIN firsts USING (doc_id)"""

ACCOUNT_BULK_LOAD_SQL = f"WITH {ACCOUNTS_CTE}\nSELECT * FROM accounts"

DEFAULT_IDS = ("0", "1", "7", "42", "250", "no-such-id", "7")


def account_get(spark: SparkSession, data_dir: str, ids: Sequence[str] = DEFAULT_IDS, index_dir: str | None = None) -> DataFrame:
    """Documents for the requested ids (exact text); absent ids give no row."""
    acc = load_accounts(spark, data_dir, index_dir)
    return acc.where(F.col("doc_id").isin(sorted(set(ids)))).select(
        "doc_id", "account_number", "balance", "firstname", "lastname", "state")


ACCOUNT_GET_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, account_number, balance, firstname, lastname, state FROM accounts
WHERE doc_id IN ('0', '1', '7', '42', '250', 'no-such-id')"""


def account_search_sorted(spark: SparkSession, data_dir: str, size: int = 10, index_dir: str | None = None) -> DataFrame:
    """Match all, sort by account number (nulls last) then id, first page."""
    acc = load_accounts(spark, data_dir, index_dir)
    order = [F.col("account_number").asc_nulls_last(), F.col("doc_id")]
    return top_ranked(acc, size, order).select("rank", "doc_id", "account_number", "balance")


ACCOUNT_SEARCH_SORTED_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY account_number NULLS LAST, doc_id) AS INTEGER) AS rank,
       doc_id, account_number, balance
FROM accounts ORDER BY account_number NULLS LAST, doc_id LIMIT 10"""


def account_match_address(spark: SparkSession, data_dir: str, text: str = "court lane", index_dir: str | None = None) -> DataFrame:
    """Accounts whose address shares any analysed word with the query."""
    acc = load_accounts(spark, data_dir, index_dir)
    return acc.where(S.match_any("address", text)).select("doc_id", "address")


ACCOUNT_MATCH_ADDRESS_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, address FROM accounts
WHERE list_has_any(regexp_extract_all(lower(address), '[\\p{{L}}\\p{{N}}]+'), ['court', 'lane'])"""


def account_phrase_search(spark: SparkSession, data_dir: str, phrase: str = "Cöck Lane", index_dir: str | None = None) -> DataFrame:
    """Accounts whose address holds the phrase's words adjacent and in order."""
    acc = load_accounts(spark, data_dir, index_dir)
    return acc.where(S.match_phrase("address", phrase)).select("doc_id", "address")


ACCOUNT_PHRASE_SEARCH_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, address FROM accounts
WHERE contains(' ' || array_to_string(regexp_extract_all(lower(address), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ', ' cöck lane ')"""


def account_bool_search(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Address must match 'lane', state must not be 'Zell', balance filtered to 20000..30000."""
    acc = load_accounts(spark, data_dir, index_dir)
    cond = S.bool_query(must=[S.match_any("address", "lane")],
                        must_not=[F.col("state") == "Zell"],
                        filter=[S.in_range("balance", 20000, 30000)])
    return acc.where(cond).select("doc_id", "address", "state", "balance")


ACCOUNT_BOOL_SEARCH_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, address, state, balance FROM accounts
WHERE coalesce(list_contains(regexp_extract_all(lower(address), '[\\p{{L}}\\p{{N}}]+'), 'lane'), false)
  AND NOT coalesce(state = 'Zell', false)
  AND coalesce(balance BETWEEN 20000 AND 30000, false)"""


def account_balance_range(spark: SparkSession, data_dir: str, gte: int = 20000, lte: int = 30000, index_dir: str | None = None) -> DataFrame:
    """Accounts with gte <= balance <= lte."""
    acc = load_accounts(spark, data_dir, index_dir)
    return acc.where(S.in_range("balance", gte, lte)).select("doc_id", "balance")


ACCOUNT_BALANCE_RANGE_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, balance FROM accounts WHERE balance BETWEEN 20000 AND 30000"""


def _state_buckets(acc: DataFrame) -> DataFrame:
    return acc.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("balance").alias("avg_balance"))


def account_state_terms(spark: SparkSession, data_dir: str, size: int = 10, index_dir: str | None = None) -> DataFrame:
    """The most frequent states with their account counts."""
    b = _state_buckets(load_accounts(spark, data_dir, index_dir))
    return top_ranked(b, size, [F.col("doc_count").desc(), F.col("state")]).select("rank", "state", "doc_count")


STATES_CTE = """
b AS (SELECT state, count(*) AS doc_count, avg(balance) AS avg_balance FROM accounts
      WHERE state IS NOT NULL GROUP BY state)"""

ACCOUNT_STATE_TERMS_SQL = f"""WITH {ACCOUNTS_CTE}, {STATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, state) AS INTEGER) AS rank, state, doc_count
FROM b ORDER BY doc_count DESC, state LIMIT 10"""


def account_state_avg_balance(spark: SparkSession, data_dir: str, size: int = 10, index_dir: str | None = None) -> DataFrame:
    """The most frequent states with account count and average balance."""
    b = _state_buckets(load_accounts(spark, data_dir, index_dir))
    return top_ranked(b, size, [F.col("doc_count").desc(), F.col("state")]).select(
        "rank", "state", "doc_count", "avg_balance")


ACCOUNT_STATE_AVG_BALANCE_SQL = f"""WITH {ACCOUNTS_CTE}, {STATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, state) AS INTEGER) AS rank, state, doc_count, avg_balance
FROM b ORDER BY doc_count DESC, state LIMIT 10"""


def account_top_states_by_balance(spark: SparkSession, data_dir: str, size: int = 10, index_dir: str | None = None) -> DataFrame:
    """States ranked by average balance (before the cut), buckets without balance last."""
    b = _state_buckets(load_accounts(spark, data_dir, index_dir))
    return top_ranked(b, size, [F.col("avg_balance").desc_nulls_last(), F.col("state")]).select(
        "rank", "state", "avg_balance", "doc_count")


ACCOUNT_TOP_STATES_BY_BALANCE_SQL = f"""WITH {ACCOUNTS_CTE}, {STATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_balance DESC NULLS LAST, state) AS INTEGER) AS rank, state,
       avg_balance, doc_count
FROM b ORDER BY avg_balance DESC NULLS LAST, state LIMIT 10"""


def account_balance_convert(spark: SparkSession, data_dir: str, rate: float = 0.92, sign: str = "€", index_dir: str | None = None) -> DataFrame:
    """Balance times one shared rate, rounded half away from zero, with a currency label.

    The rate is a literal that every task already holds (nothing to join); the
    types leave room for every digit of the product, which is rounded once.
    """
    acc = load_accounts(spark, data_dir, index_dir)
    exact = F.col("balance").cast("decimal(19,0)") * F.lit(repr(float(rate))).cast("decimal(18,12)")
    amount = F.round(exact, 2)
    return acc.select("doc_id", amount.cast("double").alias("amount"),
                      F.concat(F.lit(sign), amount.cast("decimal(38,2)").cast("string")).alias("label"))


ACCOUNT_BALANCE_CONVERT_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, CAST(round(CAST(balance AS DECIMAL(20,0)) * CAST('0.92' AS DECIMAL(24,12)), 2) AS DOUBLE) AS amount,
       '€' || CAST(CAST(round(CAST(balance AS DECIMAL(20,0)) * CAST('0.92' AS DECIMAL(24,12)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS label
FROM accounts"""


def account_pii_mask(spark: SparkSession, data_dir: str, salt: str = "s4lt", index_dir: str | None = None) -> DataFrame:
    """Hash e-mail with a salt (SHA-256 hex), redact names to an initial, drop the address."""
    acc = load_accounts(spark, data_dir, index_dir)

    def initial(c: str):
        return F.when(F.col(c).isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("***")))
    return acc.select("doc_id", F.sha2(F.concat(F.lit(salt), F.col("email")), 256).alias("email_hash"),
                      initial("firstname").alias("firstname"), initial("lastname").alias("lastname"),
                      "state", "age", "balance")


ACCOUNT_PII_MASK_SQL = f"""WITH {ACCOUNTS_CTE}
SELECT doc_id, sha256('s4lt' || email) AS email_hash,
       CASE WHEN firstname IS NOT NULL THEN substring(firstname, 1, 1) || '***' END AS firstname,
       CASE WHEN lastname IS NOT NULL THEN substring(lastname, 1, 1) || '***' END AS lastname,
       state, age, balance FROM accounts"""
