"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each constant is an independent statement of a job's result over the raw feed
tables registered as views under their own names (``cust_feed``, ``acct_feed``,
``txn_feed``, ``stream_feed``, ``dq_rules``).
"""

# Each raw risk-score spelling, the whole number it states, and its count.
RISK_SCORE_SPELLINGS = """
SELECT risk_score AS raw_value,
       CASE WHEN regexp_full_match(trim(risk_score), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(risk_score) AS INTEGER) END AS risk_score,
       count(*) AS records
FROM cust_feed WHERE risk_score IS NOT NULL GROUP BY 1
"""

# Each raw mobile-number spelling with all whitespace removed, and its count.
MOBILE_NUMBER_SPELLINGS = """
SELECT mobile_number AS raw_value, regexp_replace(mobile_number, '\\s+', '', 'g') AS mobile_number,
       count(*) AS records
FROM acct_feed WHERE mobile_number IS NOT NULL GROUP BY 1
"""

_DATE = """CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME(trim({c}), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME(trim({c}), '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match(trim({c}), '-?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) BETWEEN -62135596800 AND 253402300799
    THEN CAST(DATE '1970-01-01' + CAST(floor(CAST(trim({c}) AS BIGINT) / 86400) AS INTEGER) AS DATE)
END"""

_PROVINCE = """CASE replace(replace(replace(upper({c}), ' ', ''), '-', ''), '.', '')
  WHEN 'EASTERNCAPE' THEN 'Eastern Cape' WHEN 'EC' THEN 'Eastern Cape' WHEN 'ECAPE' THEN 'Eastern Cape'
  WHEN 'FREESTATE' THEN 'Free State' WHEN 'FS' THEN 'Free State'
  WHEN 'GAUTENG' THEN 'Gauteng' WHEN 'GP' THEN 'Gauteng'
  WHEN 'KWAZULUNATAL' THEN 'KwaZulu-Natal' WHEN 'KZN' THEN 'KwaZulu-Natal'
  WHEN 'LIMPOPO' THEN 'Limpopo' WHEN 'LP' THEN 'Limpopo'
  WHEN 'MPUMALANGA' THEN 'Mpumalanga' WHEN 'MP' THEN 'Mpumalanga'
  WHEN 'NORTHWEST' THEN 'North West' WHEN 'NW' THEN 'North West'
  WHEN 'NORTHERNCAPE' THEN 'Northern Cape' WHEN 'NC' THEN 'Northern Cape' WHEN 'NCAPE' THEN 'Northern Cape'
  WHEN 'WESTERNCAPE' THEN 'Western Cape' WHEN 'WC' THEN 'Western Cape' WHEN 'WCAPE' THEN 'Western Cape'
END"""

_MONEY = """CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?')
  THEN TRY_CAST(round(CAST(trim({c}) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END"""

_CUSTOMER_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["customer_id", "id_number", "first_name", "last_name", "dob", "gender", "province",
                                     "income_band", "segment", "risk_score", "kyc_status", "product_flags"])
_ACCOUNT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["account_id", "customer_ref", "account_type", "account_status", "open_date",
                                     "product_tier", "mobile_number", "digital_channel", "credit_limit",
                                     "current_balance", "last_activity_date"])

_CLEAN_CUSTOMERS_CTE = f"""
clean_customers AS (
  SELECT k AS customer_id, trim(id_number) AS id_number, trim(first_name) AS first_name,
         trim(last_name) AS last_name, {_DATE.format(c='dob')} AS dob, upper(trim(gender)) AS gender,
         {_PROVINCE.format(c='province')} AS province, upper(trim(income_band)) AS income_band,
         upper(trim(segment)) AS segment,
         CASE WHEN regexp_full_match(trim(risk_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(risk_score) AS INTEGER) END
           AS risk_score,
         upper(trim(kyc_status)) AS kyc_status, trim(product_flags) AS product_flags,
         TIMESTAMP '2026-03-20 14:30:00' AS ingestion_timestamp
  FROM (SELECT *, trim(customer_id) AS k,
               row_number() OVER (PARTITION BY trim(customer_id) ORDER BY source_file DESC, {_CUSTOMER_ORDER}) AS rn
        FROM cust_feed WHERE trim(customer_id) <> '') WHERE rn = 1
)"""

_CLEAN_ACCOUNTS_CTE = f"""
clean_accounts AS (
  SELECT k AS account_id, trim(customer_ref) AS customer_ref, upper(trim(account_type)) AS account_type,
         upper(trim(account_status)) AS account_status, {_DATE.format(c='open_date')} AS open_date,
         upper(trim(product_tier)) AS product_tier, regexp_replace(mobile_number, '\\s+', '', 'g') AS mobile_number,
         upper(trim(digital_channel)) AS digital_channel, {_MONEY.format(c='credit_limit')} AS credit_limit,
         {_MONEY.format(c='current_balance')} AS current_balance,
         {_DATE.format(c='last_activity_date')} AS last_activity_date,
         TIMESTAMP '2026-03-20 14:30:00' AS ingestion_timestamp
  FROM (SELECT *, trim(account_id) AS k,
               row_number() OVER (PARTITION BY trim(account_id) ORDER BY source_file DESC, {_ACCOUNT_ORDER}) AS rn
        FROM acct_feed WHERE trim(account_id) <> '') WHERE rn = 1
)"""

# Customers typed and deduplicated: latest delivery per trimmed key, ties to the greatest row.
CLEAN_CUSTOMERS = f"WITH {_CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"

# Accounts typed and deduplicated the same way.
CLEAN_ACCOUNTS = f"WITH {_CLEAN_ACCOUNTS_CTE} SELECT * FROM clean_accounts"

# Customer dimension: hash key, codes, province and the 365.25-day age band.
DIM_CUSTOMERS = f"""WITH {_CLEAN_CUSTOMERS_CTE},
aged AS (SELECT *, CAST(floor(datediff('day', dob, DATE '2026-03-20') / 365.25) AS BIGINT) AS age FROM clean_customers)
SELECT CAST(('0x' || substr(sha256(customer_id), 1, 15)) AS BIGINT) AS customer_sk, customer_id, gender, province,
       income_band, segment, risk_score, kyc_status,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 56 THEN '56-65' WHEN age >= 46 THEN '46-55'
            WHEN age >= 36 THEN '36-45' WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' END AS age_band
FROM aged"""

# Distinct owned accounts per customer province.
PROVINCE_DISTRIBUTION = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}
SELECT c.province, count(DISTINCT a.account_id) AS account_count
FROM clean_accounts a JOIN clean_customers c ON a.customer_ref = c.customer_id
GROUP BY c.province"""

_TXN_CTES = f"""
lines AS (
  SELECT source_file, line FROM txn_feed WHERE NOT regexp_full_match(line, '\\s*')
),
parsed AS (
  SELECT source_file, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM lines
),
fields AS (
  SELECT source_file, line, ok,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_id') END AS transaction_id,
    CASE WHEN ok THEN json_extract_string(line, '$.account_id') END AS account_id,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_date') END AS date_raw,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_time') END AS transaction_time,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_type') END AS transaction_type,
    CASE WHEN ok THEN json_extract_string(line, '$.merchant_category') END AS merchant_category,
    CASE WHEN ok THEN json_extract_string(line, '$.merchant_subcategory') END AS merchant_subcategory,
    CASE WHEN ok THEN json_type(json_extract(line, '$.amount')) END AS amount_type,
    CASE WHEN ok THEN json_extract_string(line, '$.amount') END AS amount_text,
    CASE WHEN ok THEN json_extract_string(line, '$.currency') END AS currency_raw,
    CASE WHEN ok THEN json_extract_string(line, '$.channel') END AS channel,
    CASE WHEN ok THEN json_extract_string(line, '$.location.province') END AS location_province,
    CASE WHEN ok THEN json_extract_string(line, '$.location.city') END AS location_city,
    CASE WHEN ok THEN json_extract_string(line, '$.location.coordinates') END AS location_coordinates,
    CASE WHEN ok THEN json_extract_string(line, '$.metadata.device_id') END AS device_id,
    CASE WHEN ok THEN json_extract_string(line, '$.metadata.session_id') END AS session_id,
    CASE WHEN ok AND json_type(json_extract(line, '$.metadata.retry_flag')) = 'BOOLEAN'
         THEN CAST(json_extract(line, '$.metadata.retry_flag') AS BOOLEAN) END AS retry_flag
  FROM parsed
),
typed AS (
  SELECT *,
    nullif(trim(transaction_id), '') AS tid,
    trim(account_id) AS acct,
    {_DATE.format(c='date_raw')} AS txn_date,
    CASE WHEN regexp_full_match(trim(date_raw), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND TRY_STRPTIME(trim(date_raw), '%Y-%m-%d') IS NOT NULL THEN 'ISO'
         WHEN {_DATE.format(c='date_raw')} IS NOT NULL AND regexp_full_match(trim(date_raw), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'DMY'
         WHEN {_DATE.format(c='date_raw')} IS NOT NULL THEN 'EPOCH'
         WHEN date_raw IS NOT NULL THEN 'INVALID' END AS date_form,
    amount_type = 'VARCHAR' AS amount_quoted,
    amount_type IS NOT NULL AND amount_type <> 'NULL' AS amount_present,
    CASE WHEN amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
           THEN TRY_CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         WHEN amount_type = 'VARCHAR' THEN {_MONEY.format(c='amount_text')} END AS amount,
    upper(trim(transaction_type)) AS type_code, upper(trim(channel)) AS channel_code,
    upper(trim(merchant_category)) AS category_code,
    CASE WHEN upper(trim(currency_raw)) IN ('ZAR', 'R', 'RANDS', '710') THEN 'ZAR' END AS currency,
    {_PROVINCE.format(c='location_province')} AS province
  FROM fields
),
stamped AS (
  SELECT *,
    CASE WHEN txn_date IS NULL THEN NULL
         WHEN transaction_time IS NULL THEN CAST(txn_date AS TIMESTAMP)
         WHEN regexp_full_match(trim(transaction_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN CAST(txn_date AS TIMESTAMP) + to_seconds(
             CAST(substr(trim(transaction_time), 1, 2) AS BIGINT) * 3600
             + CAST(substr(trim(transaction_time), 4, 2) AS BIGINT) * 60
             + CAST(substr(trim(transaction_time), 7, 2) AS BIGINT)) END AS txn_ts
  FROM typed
),
dim_accounts AS (
  SELECT a.account_id, a.customer_ref AS customer_id
  FROM clean_accounts a JOIN clean_customers c ON a.customer_ref = c.customer_id
),
ranked AS (
  SELECT s.*, d.account_id AS dim_account_id, d.customer_id AS dim_customer_id,
    CASE WHEN ok AND tid IS NOT NULL THEN row_number() OVER (
      PARTITION BY CASE WHEN ok THEN tid END ORDER BY txn_ts ASC NULLS LAST, source_file, line) END AS rn
  FROM stamped s LEFT JOIN dim_accounts d ON s.acct = d.account_id
),
checked AS (
  SELECT *,
    (transaction_id IS NULL OR trim(transaction_id) = '' OR account_id IS NULL OR trim(account_id) = ''
     OR date_raw IS NULL OR trim(date_raw) = '' OR NOT amount_present
     OR (amount_quoted AND trim(amount_text) = '')
     OR transaction_type IS NULL OR trim(transaction_type) = '' OR currency_raw IS NULL OR trim(currency_raw) = ''
     OR channel IS NULL OR trim(channel) = '') AS i_null,
    coalesce(rn > 1, false) AS i_dup,
    coalesce(acct <> '' AND dim_account_id IS NULL, false) AS i_orphan,
    coalesce(amount_quoted OR (amount_present AND amount IS NULL), false) AS i_amount,
    (amount_present AND amount IS NULL) AS bad_amount,
    coalesce(type_code NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL'), false)
      OR coalesce(channel_code NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL'), false) AS i_domain,
    coalesce(date_form <> 'ISO', false) AS i_date,
    coalesce(date_form = 'INVALID', false) AS bad_date,
    coalesce(currency_raw <> 'ZAR', false) AS i_ccy,
    coalesce(currency_raw <> 'ZAR' AND currency IS NULL, false) AS bad_ccy
  FROM ranked
),
decided AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'MALFORMED_RECORD'
         WHEN i_null THEN 'NULL_REQUIRED' WHEN i_dup THEN 'DUPLICATE_DEDUPED'
         WHEN i_orphan THEN 'ORPHANED_ACCOUNT' WHEN i_domain OR coalesce(bad_amount, false) THEN 'TYPE_MISMATCH'
         WHEN bad_date THEN 'DATE_FORMAT' WHEN bad_ccy THEN 'CURRENCY_VARIANT' END AS reason,
    CASE WHEN i_null THEN 'NULL_REQUIRED' WHEN i_dup THEN 'DUPLICATE_DEDUPED'
         WHEN i_orphan THEN 'ORPHANED_ACCOUNT' WHEN i_amount OR i_domain THEN 'TYPE_MISMATCH'
         WHEN i_date THEN 'DATE_FORMAT' WHEN i_ccy THEN 'CURRENCY_VARIANT' END AS first_issue
  FROM checked
),
fact AS (
  SELECT
    CAST(('0x' || substr(sha256(tid), 1, 15)) AS BIGINT) AS transaction_sk, tid AS transaction_id,
    CAST(('0x' || substr(sha256(dim_account_id), 1, 15)) AS BIGINT) AS account_sk,
    CAST(('0x' || substr(sha256(dim_customer_id), 1, 15)) AS BIGINT) AS customer_sk,
    txn_date AS transaction_date, txn_ts AS transaction_timestamp, type_code AS transaction_type,
    category_code AS merchant_category, merchant_subcategory, amount, currency, channel_code AS channel,
    province, first_issue AS dq_flag, TIMESTAMP '2026-03-20 14:30:00' AS ingestion_timestamp
  FROM decided WHERE reason IS NULL
)"""

# The transaction fact under the default rule set.
FACT_TRANSACTIONS = f"WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_TXN_CTES} SELECT * FROM fact"

# Validation query 1: count, total and share of fact rows per transaction type.
VOLUME_BY_TYPE = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_TXN_CTES}
SELECT transaction_type, count(*) AS record_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST((CAST(count(*) AS HUGEINT) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
            AS DECIMAL(5, 2)) AS pct_of_total
FROM fact GROUP BY transaction_type ORDER BY transaction_type"""

# Per-line rule decisions: issues are summarised by the first one, as in the fact flag.
RULE_REASONS = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_TXN_CTES}
SELECT reason, CASE WHEN reason IS NULL THEN first_issue END AS dq_flag, count(*) AS n
FROM decided GROUP BY ALL"""

_WELL_FORMED = """
wf AS (
  SELECT source_file, line FROM txn_feed
  WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
)"""

# Each raw province spelling of customers and transaction locations with its canonical name.
PROVINCE_SPELLINGS = f"""WITH {_WELL_FORMED},
raw AS (
  SELECT 'customers' AS feed, province AS raw_value FROM cust_feed
  UNION ALL SELECT 'transactions', json_extract_string(line, '$.location.province') FROM wf
)
SELECT feed, raw_value, {_PROVINCE.format(c='raw_value')} AS province, count(*) AS records
FROM raw WHERE raw_value IS NOT NULL GROUP BY feed, raw_value"""

# Each raw currency token of transaction and stream lines, its repair and whether it was a variant.
CURRENCY_SPELLINGS = f"""WITH {_WELL_FORMED},
swf AS (
  SELECT line FROM stream_feed
  WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
),
raw AS (
  SELECT 'transactions' AS feed, json_extract_string(line, '$.currency') AS raw_value FROM wf
  UNION ALL SELECT 'stream', json_extract_string(line, '$.currency') FROM swf
)
SELECT feed, raw_value,
       CASE WHEN upper(trim(raw_value)) IN ('ZAR', 'R', 'RANDS', '710') THEN 'ZAR' END AS currency,
       upper(trim(raw_value)) IN ('ZAR', 'R', 'RANDS', '710') AND raw_value <> 'ZAR' AS variant,
       count(*) AS records
FROM raw WHERE raw_value IS NOT NULL GROUP BY feed, raw_value"""

_COORD = """CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

# Each raw coordinate text split into latitude and longitude.
COORDINATE_SPELLINGS = f"""WITH {_WELL_FORMED},
raw AS (SELECT json_extract_string(line, '$.location.coordinates') AS raw_value FROM wf)
SELECT raw_value,
       {_COORD.format(c="split_part(raw_value, ',', 1)")} AS latitude,
       CASE WHEN strpos(raw_value, ',') > 0 THEN {_COORD.format(c="split_part(raw_value, ',', 2)")} END AS longitude,
       count(*) AS records
FROM raw WHERE raw_value IS NOT NULL GROUP BY raw_value"""

_DOMAIN_VALUES = {
    ("customers", "gender"): "'M', 'F', 'NB', 'UNKNOWN'",
    ("customers", "income_band"): "'LOW', 'LOWER_MIDDLE', 'MIDDLE', 'UPPER_MIDDLE', 'HIGH'",
    ("customers", "segment"): "'MASS', 'EMERGING', 'MIDDLE_MKT', 'PROFESSIONAL', 'PRIVATE'",
    ("customers", "kyc_status"): "'VERIFIED', 'PENDING', 'FAILED'",
    ("accounts", "account_type"): "'SAVINGS', 'TRANSACTIONAL', 'CREDIT'",
    ("accounts", "account_status"): "'ACTIVE', 'DORMANT', 'CLOSED', 'SUSPENDED'",
    ("accounts", "product_tier"): "'BASIC', 'STANDARD', 'PREMIUM'",
    ("accounts", "digital_channel"): "'APP', 'USSD', 'WEB'",
    ("transactions", "transaction_type"): "'DEBIT', 'CREDIT', 'FEE', 'REVERSAL'",
    ("transactions", "channel"): "'POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL'",
}


def _code_rows() -> str:
    parts = []
    for (feed, field), values in _DOMAIN_VALUES.items():
        if feed == "transactions":
            src, col = "wf", f"json_extract_string(line, '$.{field}')"
        else:
            src, col = ("cust_feed" if feed == "customers" else "acct_feed"), field
        parts.append(f"SELECT '{feed}' AS feed, '{field}' AS field, {col} AS raw_value, "
                     f"upper(trim({col})) IN ({values}) AS allowed FROM {src}")
    return "\n  UNION ALL ".join(parts)


# Each raw spelling of every enumerated field with its standard code and whether the domain allows it.
CODE_SPELLINGS = f"""WITH {_WELL_FORMED},
raw AS (
  {_code_rows()}
)
SELECT feed, field, raw_value, upper(trim(raw_value)) AS code, allowed, count(*) AS records
FROM raw WHERE raw_value IS NOT NULL GROUP BY feed, field, raw_value, allowed"""

# Codes outside their domain after trimming and upper-casing.
DOMAIN_VIOLATIONS = f"""WITH {_WELL_FORMED},
raw AS (
  {_code_rows()}
)
SELECT feed, field, upper(trim(raw_value)) AS code, count(*) AS records
FROM raw WHERE raw_value IS NOT NULL AND NOT allowed GROUP BY feed, field, upper(trim(raw_value))"""

_FORM = """CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(trim({c}), '%Y-%m-%d') IS NOT NULL THEN 'ISO'
  WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND TRY_STRPTIME(trim({c}), '%d/%m/%Y') IS NOT NULL THEN 'DMY'
  WHEN regexp_full_match(trim({c}), '-?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN 'EPOCH'
  ELSE 'INVALID' END"""

_DATE_VALUES = f"""{_WELL_FORMED},
raw AS (
  SELECT 'customers' AS feed, 'dob' AS field, dob AS raw_value FROM cust_feed
  UNION ALL SELECT 'accounts', 'open_date', open_date FROM acct_feed
  UNION ALL SELECT 'accounts', 'last_activity_date', last_activity_date FROM acct_feed
  UNION ALL SELECT 'transactions', 'transaction_date', json_extract_string(line, '$.transaction_date') FROM wf
)"""

# Every raw date value with its parsed date, form and count.
DATE_SPELLINGS = f"""WITH {_DATE_VALUES}
SELECT feed, field, raw_value, {_DATE.format(c='raw_value')} AS parsed_date, {_FORM.format(c='raw_value')} AS form,
       count(*) AS records
FROM raw WHERE raw_value IS NOT NULL GROUP BY feed, field, raw_value"""

# Non-ISO date values counted by feed, field and form.
DATE_FORMAT_COUNTS = f"""WITH {_DATE_VALUES}
SELECT feed, field, {_FORM.format(c='raw_value')} AS form, count(*) AS records
FROM raw WHERE raw_value IS NOT NULL AND {_FORM.format(c='raw_value')} <> 'ISO' GROUP BY ALL"""

# Hash surrogate key of every distinct trimmed natural key.
HASH_KEYS = f"""WITH {_WELL_FORMED},
keys AS (
  SELECT DISTINCT 'customer' AS entity, trim(customer_id) AS natural_key FROM cust_feed
  UNION SELECT 'account', trim(account_id) FROM acct_feed
  UNION SELECT 'transaction', trim(json_extract_string(line, '$.transaction_id')) FROM wf
)
SELECT entity, natural_key, CAST(('0x' || substr(sha256(natural_key), 1, 15)) AS BIGINT) AS sk
FROM keys WHERE natural_key IS NOT NULL AND natural_key <> ''"""

_GOLD = f"WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_TXN_CTES}"

# Daily count, amount and active accounts per transaction type.
DAILY_VOLUME = f"""{_GOLD}
SELECT transaction_date, transaction_type, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(DISTINCT account_sk) AS accounts
FROM fact GROUP BY ALL"""

# Per-account activity profile.
ACCOUNT_ACTIVITY = f"""{_GOLD}
SELECT d.account_id, d.customer_id, count(*) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type IN ('CREDIT', 'REVERSAL')), 0) AS DECIMAL(28, 2)) AS money_in,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type IN ('DEBIT', 'FEE')), 0) AS DECIMAL(28, 2)) AS money_out,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type IN ('CREDIT', 'REVERSAL')), 0)
            - coalesce(sum(amount) FILTER (WHERE transaction_type IN ('DEBIT', 'FEE')), 0) AS DECIMAL(29, 2)) AS net_amount,
       min(transaction_timestamp) AS first_timestamp, max(transaction_timestamp) AS last_timestamp
FROM fact f JOIN (SELECT account_id, customer_id, CAST(('0x' || substr(sha256(account_id), 1, 15)) AS BIGINT) AS sk
                  FROM dim_accounts) d ON f.account_sk = d.sk
GROUP BY d.account_id, d.customer_id"""

# Monthly debit spend per merchant category.
MERCHANT_CATEGORY_SPEND = f"""{_GOLD}
SELECT strftime(transaction_date, '%Y-%m') AS month, merchant_category, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(18, 2)) AS avg_amount,
       count(DISTINCT account_sk) AS accounts
FROM fact WHERE transaction_type = 'DEBIT' GROUP BY ALL"""

# Clean and flagged fact rows as two labelled rows.
FLAGGED_VS_CLEAN = f"""{_GOLD}
SELECT 'clean_records' AS source, count(*) FILTER (WHERE dq_flag IS NULL) AS flagged_count FROM fact
UNION ALL SELECT 'fact_transactions', count(*) FILTER (WHERE dq_flag IS NOT NULL) FROM fact"""

# The fifty newest fact transactions of every account.
LAST_50_PER_ACCOUNT = f"""{_GOLD}
SELECT account_id, transaction_id, transaction_timestamp, amount, transaction_type, channel, rank FROM (
  SELECT d.account_id, f.transaction_id, f.transaction_timestamp, f.amount, f.transaction_type, f.channel,
         CAST(row_number() OVER (PARTITION BY f.account_sk ORDER BY f.transaction_timestamp DESC NULLS LAST,
                                 f.transaction_id DESC) AS INTEGER) AS rank
  FROM fact f JOIN (SELECT account_id, CAST(('0x' || substr(sha256(account_id), 1, 15)) AS BIGINT) AS sk
                    FROM dim_accounts) d ON f.account_sk = d.sk
) WHERE rank <= 50"""

# Records missing each mandatory field of the transaction and account feeds.
NULL_REQUIRED_COUNTS = f"""{_GOLD},
wfl AS (SELECT * FROM typed WHERE ok)
SELECT 'transactions' AS feed, f.field, count(*) FILTER (WHERE CASE f.field
    WHEN 'transaction_id' THEN transaction_id IS NULL OR trim(transaction_id) = ''
    WHEN 'account_id' THEN account_id IS NULL OR trim(account_id) = ''
    WHEN 'transaction_date' THEN date_raw IS NULL OR trim(date_raw) = ''
    WHEN 'amount' THEN NOT amount_present OR (amount_quoted AND trim(amount_text) = '')
    WHEN 'transaction_type' THEN transaction_type IS NULL OR trim(transaction_type) = ''
    WHEN 'currency' THEN currency_raw IS NULL OR trim(currency_raw) = ''
    WHEN 'channel' THEN channel IS NULL OR trim(channel) = '' END) AS missing, count(*) AS records
FROM wfl, (VALUES ('transaction_id'), ('account_id'), ('transaction_date'), ('amount'), ('transaction_type'),
                  ('currency'), ('channel')) f(field)
GROUP BY f.field
UNION ALL
SELECT 'accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL OR trim(account_id) = ''), count(*)
FROM acct_feed"""

# Outcome counts and totals of converting amounts and balances to money.
MONEY_CONVERSION = f"""{_GOLD},
txn AS (
  SELECT 'transactions' AS feed, 'amount' AS field,
         CASE WHEN NOT amount_present THEN NULL
              WHEN amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number'
              WHEN amount IS NOT NULL THEN 'text_ok' ELSE 'text_failed' END AS outcome, amount AS value
  FROM typed WHERE ok
),
acct AS (
  SELECT 'accounts' AS feed, 'current_balance' AS field,
         CASE WHEN {_MONEY.format(c='current_balance')} IS NOT NULL THEN 'text_ok' ELSE 'text_failed' END AS outcome,
         {_MONEY.format(c='current_balance')} AS value
  FROM acct_feed WHERE current_balance IS NOT NULL
  UNION ALL
  SELECT 'accounts', 'credit_limit',
         CASE WHEN {_MONEY.format(c='credit_limit')} IS NOT NULL THEN 'text_ok' ELSE 'text_failed' END,
         {_MONEY.format(c='credit_limit')}
  FROM acct_feed WHERE credit_limit IS NOT NULL
)
SELECT feed, field, outcome, count(*) AS records,
       CASE WHEN outcome <> 'text_failed' THEN CAST(sum(value) AS DECIMAL(28, 2)) END AS total
FROM (SELECT * FROM txn UNION ALL SELECT * FROM acct) WHERE outcome IS NOT NULL GROUP BY feed, field, outcome"""

_DELIVERY = """CAST(TRY_STRPTIME(regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%Y%m%d') AS DATE)"""

# Every delivered file with record, malformed and distinct-key counts.
FILE_MANIFEST = f"""{_GOLD},
stream_lines AS (
  SELECT source_file, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM stream_feed WHERE NOT regexp_full_match(line, '\\s*')
)
SELECT 'customers' AS feed, source_file, count(*) AS records, 0 AS malformed,
       count(DISTINCT nullif(trim(customer_id), '')) AS distinct_keys, {_DELIVERY} AS delivery_date
FROM cust_feed GROUP BY source_file
UNION ALL
SELECT 'accounts', source_file, count(*), 0, count(DISTINCT nullif(trim(account_id), '')), {_DELIVERY}
FROM acct_feed GROUP BY source_file
UNION ALL
SELECT 'transactions', source_file, count(*), count(*) FILTER (WHERE NOT ok), count(DISTINCT tid), {_DELIVERY}
FROM typed GROUP BY source_file
UNION ALL
SELECT 'stream', source_file, count(*), count(*) FILTER (WHERE NOT ok),
       count(DISTINCT CASE WHEN ok THEN nullif(trim(json_extract_string(line, '$.transaction_id')), '') END),
       {_DELIVERY}
FROM stream_lines GROUP BY source_file"""

# Surviving transactions whose account is not in the account dimension, with the cause.
ORPHANS = f"""{_GOLD}
SELECT tid AS transaction_id, acct AS account_id,
       CASE WHEN acct IN (SELECT account_id FROM clean_accounts) THEN 'NO_CUSTOMER' ELSE 'NO_ACCOUNT' END AS cause
FROM decided WHERE rn = 1 AND acct <> '' AND dim_account_id IS NULL"""

# Transaction ids delivered on two or more lines.
DUPLICATES = f"""{_GOLD}
SELECT tid AS transaction_id, count(*) AS copies, count(*) - 1 AS removed,
       max(txn_ts) FILTER (WHERE rn = 1) AS kept_timestamp,
       coalesce(CAST(epoch(max(txn_ts)) - epoch(min(txn_ts)) AS BIGINT), 0) AS spread_seconds,
       count(DISTINCT source_file) AS files
FROM decided WHERE rn IS NOT NULL GROUP BY tid HAVING count(*) >= 2"""

# Surviving transactions whose amount arrived as text or does not convert.
TYPE_MISMATCHES = f"""{_GOLD}
SELECT tid AS transaction_id, CASE WHEN amount_type = 'VARCHAR' THEN amount_text END AS amount_text, amount,
       amount IS NOT NULL AS castable
FROM decided WHERE rn = 1 AND (amount_quoted OR (amount_present AND amount IS NULL))"""

# Surviving transactions whose currency is not exactly ZAR.
CURRENCY_VARIANTS = f"""{_GOLD}
SELECT tid AS transaction_id, currency_raw AS raw_currency, currency, currency IS NOT NULL AS repaired
FROM decided WHERE rn = 1 AND currency_raw IS NOT NULL AND currency_raw <> 'ZAR'"""

# Each clean account whose owner is a clean customer.
ACCOUNT_CUSTOMER_LINK = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}
SELECT a.customer_ref AS customer_id, a.account_id
FROM clean_accounts a WHERE a.customer_ref IN (SELECT customer_id FROM clean_customers)"""

# The account dimension of owned accounts with hash keys.
DIM_ACCOUNTS = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}
SELECT CAST(('0x' || substr(sha256(account_id), 1, 15)) AS BIGINT) AS account_sk, account_id,
       customer_ref AS customer_id, account_type, account_status, open_date, product_tier, digital_channel,
       credit_limit, current_balance, last_activity_date
FROM clean_accounts WHERE customer_ref IN (SELECT customer_id FROM clean_customers)"""

# Share of each channel within each customer province.
CHANNEL_MIX = f"""{_GOLD},
cust AS (SELECT CAST(('0x' || substr(sha256(customer_id), 1, 15)) AS BIGINT) AS sk, province FROM clean_customers),
g AS (SELECT c.province, f.channel, count(*) AS n FROM fact f JOIN cust c ON f.customer_sk = c.sk GROUP BY ALL)
SELECT province, channel, n AS transactions,
       CAST((CAST(n AS HUGEINT) * 20000 + sum(n) OVER (PARTITION BY province))
            // (2 * sum(n) OVER (PARTITION BY province)) / 100 AS DECIMAL(5, 2)) AS pct_of_province
FROM g"""

_STREAM_CTES = f"""
s_lines AS (
  SELECT source_file, arrived_at, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM stream_feed WHERE NOT regexp_full_match(line, '\\s*')
),
s_fields AS (
  SELECT source_file, arrived_at, line,
    nullif(trim(json_extract_string(line, '$.transaction_id')), '') AS tid,
    nullif(trim(json_extract_string(line, '$.account_id')), '') AS acct,
    json_extract_string(line, '$.transaction_date') AS date_raw,
    json_extract_string(line, '$.transaction_time') AS transaction_time,
    upper(trim(json_extract_string(line, '$.transaction_type'))) AS type_code,
    upper(trim(json_extract_string(line, '$.channel'))) AS channel_code,
    json_type(json_extract(line, '$.amount')) AS amount_type,
    json_extract_string(line, '$.amount') AS amount_text,
    CASE WHEN upper(trim(json_extract_string(line, '$.currency'))) IN ('ZAR', 'R', 'RANDS', '710') THEN 'ZAR' END
      AS currency
  FROM s_lines WHERE ok
),
s_typed AS (
  SELECT *,
    CASE WHEN amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
           THEN TRY_CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         WHEN amount_type = 'VARCHAR' THEN {_MONEY.format(c='amount_text')} END AS amount,
    {_DATE.format(c='date_raw')} AS d
  FROM s_fields
),
s_events AS (
  SELECT *,
    CASE WHEN d IS NULL THEN NULL
         WHEN transaction_time IS NULL THEN CAST(d AS TIMESTAMP)
         WHEN regexp_full_match(trim(transaction_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN CAST(d AS TIMESTAMP) + to_seconds(
             CAST(substr(trim(transaction_time), 1, 2) AS BIGINT) * 3600
             + CAST(substr(trim(transaction_time), 4, 2) AS BIGINT) * 60
             + CAST(substr(trim(transaction_time), 7, 2) AS BIGINT)) END AS ts
  FROM s_typed
),
s_ok AS (
  SELECT * FROM s_events
  WHERE tid IS NOT NULL AND acct IS NOT NULL AND amount IS NOT NULL
    AND type_code IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL') AND ts IS NOT NULL AND currency = 'ZAR'
    AND (channel_code IS NULL OR channel_code IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL'))
),
s_clean AS (
  SELECT tid AS transaction_id, acct AS account_id, ts AS transaction_timestamp, amount,
         type_code AS transaction_type, channel_code AS channel, source_file, arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY source_file, ts, line) AS rn FROM s_ok) WHERE rn = 1
),
s_known AS (
  SELECT e.* FROM s_clean e
  WHERE e.account_id IN (SELECT a.account_id FROM clean_accounts a JOIN clean_customers c ON a.customer_ref = c.customer_id)
)"""

_STREAM = f"WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_STREAM_CTES}"

# Acceptable stream events, each transaction id once (first file in name order wins).
STREAM_CLEAN = f"""{_STREAM}
SELECT transaction_id, account_id, transaction_timestamp, amount, transaction_type, channel, source_file FROM s_clean"""

# Clean stream events of accounts known to the account dimension.
STREAM_KNOWN_EVENTS = f"""{_STREAM}
SELECT transaction_id, account_id, transaction_timestamp, amount, transaction_type, channel, source_file FROM s_known"""

# Accepted events per delay band (file arrival minus event time).
STREAM_LATENCY = f"""{_STREAM},
bands AS (SELECT * FROM (VALUES ('<=300'), ('301-600'), ('>600')) b(band)),
lat AS (
  SELECT CASE WHEN epoch(arrived_at) - epoch(transaction_timestamp) <= 300 THEN '<=300'
              WHEN epoch(arrived_at) - epoch(transaction_timestamp) <= 600 THEN '301-600' ELSE '>600' END AS band
  FROM s_known
)
SELECT b.band, count(l.band) AS events FROM bands b LEFT JOIN lat l ON b.band = l.band GROUP BY b.band"""

# Events older than an event of the same account taken from an earlier file.
STREAM_LATE_EVENTS = f"""{_STREAM},
per_file AS (SELECT account_id, source_file, max(transaction_timestamp) AS file_max FROM s_known GROUP BY ALL),
earlier AS (
  SELECT account_id, source_file, max(file_max) OVER (PARTITION BY account_id ORDER BY source_file
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM per_file
)
SELECT e.transaction_id, e.account_id, e.transaction_timestamp, e.source_file,
       CAST(epoch(x.earlier_max) - epoch(e.transaction_timestamp) AS BIGINT) AS behind_seconds
FROM s_known e JOIN earlier x ON e.account_id = x.account_id AND e.source_file = x.source_file
WHERE x.earlier_max > e.transaction_timestamp"""

_ISO = """CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(TRY_STRPTIME(trim({c}), '%Y-%m-%d') AS DATE) END"""

_WIDE_LATEST = f"""{_WELL_FORMED},
w_fields AS (
  SELECT source_file, line,
    trim(json_extract_string(line, '$.transaction_id')) AS tid,
    json_extract_string(line, '$.account_id') AS account_id,
    json_extract_string(line, '$.transaction_date') AS date_raw,
    json_extract_string(line, '$.transaction_time') AS transaction_time,
    json_type(json_extract(line, '$.amount')) AS amount_type,
    json_extract_string(line, '$.amount') AS amount_text,
    json_extract_string(line, '$.currency') AS currency_raw,
    json_extract_string(line, '$.transaction_type') AS transaction_type,
    json_extract_string(line, '$.merchant_category') AS merchant_category,
    json_extract_string(line, '$.channel') AS channel,
    json_extract_string(line, '$.location.province') AS location_province,
    json_extract_string(line, '$.location.city') AS location_city,
    json_extract_string(line, '$.location.coordinates') AS location_coordinates
  FROM wf WHERE json_extract_string(line, '$.transaction_id') IS NOT NULL
),
w_typed AS (
  SELECT *, {_ISO.format(c='date_raw')} AS d,
    CASE WHEN amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
           THEN TRY_CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         WHEN amount_type = 'VARCHAR' THEN {_MONEY.format(c='amount_text')} END AS amount
  FROM w_fields
),
w_stamped AS (
  SELECT *,
    CASE WHEN d IS NULL THEN NULL
         WHEN transaction_time IS NULL THEN CAST(d AS TIMESTAMP)
         WHEN regexp_full_match(trim(transaction_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN CAST(d AS TIMESTAMP) + to_seconds(
             CAST(substr(trim(transaction_time), 1, 2) AS BIGINT) * 3600
             + CAST(substr(trim(transaction_time), 4, 2) AS BIGINT) * 60
             + CAST(substr(trim(transaction_time), 7, 2) AS BIGINT)) END AS ts
  FROM w_typed
),
w_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY ts DESC NULLS LAST, source_file DESC,
                                                 line DESC) AS rn FROM w_stamped) WHERE rn = 1
),
w_flags AS (
  SELECT tid AS transaction_id, true AS dq_valid_transaction_id, account_id IS NOT NULL AS dq_valid_account_id,
         d IS NOT NULL AS dq_valid_transaction_date, amount IS NOT NULL AS dq_valid_amount,
         coalesce(upper(trim(currency_raw)) = 'ZAR', false) AS dq_valid_currency
  FROM w_latest
)"""

# Five validity checks per transaction id of the wide profile and their conjunction.
VALIDITY_FLAGS = f"""WITH {_WIDE_LATEST}
SELECT *, dq_valid_transaction_id AND dq_valid_account_id AND dq_valid_transaction_date AND dq_valid_amount
          AND dq_valid_currency AS dq_is_valid
FROM w_flags"""

# Total, valid and invalid transactions of the wide profile.
WIDE_COUNTS = f"""WITH {_WIDE_LATEST}
SELECT count(*) AS total_count,
       count(*) FILTER (WHERE dq_valid_account_id AND dq_valid_transaction_date AND dq_valid_amount AND dq_valid_currency)
         AS valid_count,
       count(*) FILTER (WHERE NOT (dq_valid_account_id AND dq_valid_transaction_date AND dq_valid_amount
                                   AND dq_valid_currency)) AS invalid_count
FROM w_flags"""

# Dense 1..N keys of the wide dimensions' natural keys in byte order.
DENSE_KEYS = f"""
SELECT 'customer' AS entity, k AS natural_key, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS sk
FROM (SELECT DISTINCT trim(customer_id) AS k FROM cust_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'account', k, CAST(row_number() OVER (ORDER BY k) AS INTEGER)
FROM (SELECT DISTINCT trim(account_id) AS k FROM acct_feed WHERE account_id IS NOT NULL)"""

_ISSUES = """list_filter([CASE WHEN i_null THEN 'NULL_REQUIRED' END, {dup}CASE WHEN i_orphan THEN 'ORPHANED_ACCOUNT' END,
  CASE WHEN i_amount OR i_domain THEN 'TYPE_MISMATCH' END, CASE WHEN i_date THEN 'DATE_FORMAT' END,
  CASE WHEN i_ccy THEN 'CURRENCY_VARIANT' END], lambda x: x IS NOT NULL)"""

# Survivor of every transaction id, typed and repaired, with its data-quality issues.
CLEAN_TRANSACTIONS = f"""{_GOLD}
SELECT tid AS transaction_id, acct AS account_id, txn_date AS transaction_date, txn_ts AS transaction_timestamp,
       type_code AS transaction_type, category_code AS merchant_category,
       merchant_subcategory, amount, currency, channel_code AS channel, province AS location_province, location_city,
       {_COORD.format(c="split_part(location_coordinates, ',', 1)")} AS latitude,
       CASE WHEN strpos(location_coordinates, ',') > 0
            THEN {_COORD.format(c="split_part(location_coordinates, ',', 2)")} END AS longitude,
       device_id, session_id, retry_flag, source_file, {_ISSUES.format(dup='')} AS issues
FROM decided WHERE rn = 1"""

# Every raw line with its issues and the keep or exclude decision of the default rules.
RULE_DECISIONS = f"""{_GOLD}
SELECT source_file, tid AS transaction_id,
       CASE WHEN ok THEN {_ISSUES.format(dup="CASE WHEN i_dup THEN 'DUPLICATE_DEDUPED' END, ")}
            ELSE CAST([] AS VARCHAR[]) END AS issues,
       reason IS NULL AS kept, reason, CASE WHEN reason IS NULL THEN first_issue END AS dq_flag
FROM decided"""

_CUSTOMERS_WIDE_CTE = f"""
cw AS (
  SELECT k AS customer_id, trim(id_number) AS id_number, trim(first_name) AS first_name, trim(last_name) AS last_name,
         {_ISO.format(c='dob')} AS dob, upper(trim(gender)) AS gender, trim(province) AS province,
         upper(trim(income_band)) AS income_band, upper(trim(segment)) AS segment,
         CASE WHEN regexp_full_match(trim(risk_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(risk_score) AS INTEGER) END
           AS risk_score,
         upper(trim(kyc_status)) AS kyc_status, trim(product_flags) AS product_flags
  FROM (SELECT *, trim(customer_id) AS k,
               row_number() OVER (PARTITION BY trim(customer_id) ORDER BY source_file DESC, {_CUSTOMER_ORDER}) AS rn
        FROM cust_feed WHERE customer_id IS NOT NULL) WHERE rn = 1
),
cw_aged AS (
  SELECT *, CAST(2026 - year(dob) - CASE WHEN 3 < month(dob) OR (3 = month(dob) AND 20 < day(dob)) THEN 1 ELSE 0 END
                 AS BIGINT) AS age
  FROM cw
)"""

_ACCOUNTS_WIDE_CTE = f"""
aw AS (
  SELECT k AS account_id, trim(customer_ref) AS customer_id, upper(trim(account_type)) AS account_type,
         upper(trim(account_status)) AS account_status, {_ISO.format(c='open_date')} AS open_date,
         upper(trim(product_tier)) AS product_tier, regexp_replace(mobile_number, '\\s+', '', 'g') AS mobile_number,
         upper(trim(digital_channel)) AS digital_channel, {_MONEY.format(c='credit_limit')} AS credit_limit,
         {_MONEY.format(c='current_balance')} AS current_balance,
         {_ISO.format(c='last_activity_date')} AS last_activity_date
  FROM (SELECT *, trim(account_id) AS k,
               row_number() OVER (PARTITION BY trim(account_id) ORDER BY source_file DESC, {_ACCOUNT_ORDER}) AS rn
        FROM acct_feed WHERE account_id IS NOT NULL) WHERE rn = 1
)"""

_BAND_CALENDAR = """CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age < 18 THEN 'UNDER_18' WHEN age < 25 THEN '18_24'
  WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64'
  ELSE '65_PLUS' END"""

# The wide profile's fifteen-column customer dimension with dense keys and calendar age.
DIM_CUSTOMERS_WIDE = f"""WITH {_CUSTOMERS_WIDE_CTE}
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, customer_id, id_number, first_name,
       last_name, dob, age, {_BAND_CALENDAR} AS age_band, gender, province, income_band, segment, risk_score,
       kyc_status, product_flags
FROM cw_aged"""

# The wide profile's twelve-column account dimension with dense keys.
DIM_ACCOUNTS_WIDE = f"""WITH {_ACCOUNTS_WIDE_CTE}
SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS account_sk, account_id, customer_id, account_type,
       account_status, open_date, product_tier, mobile_number, digital_channel, credit_limit, current_balance,
       last_activity_date
FROM aw"""

# Calendar age and band of every clean customer on 2026-03-20.
AGE_BAND_CALENDAR = f"""WITH {_CLEAN_CUSTOMERS_CTE},
aged AS (
  SELECT customer_id, dob,
         CAST(2026 - year(dob) - CASE WHEN 3 < month(dob) OR (3 = month(dob) AND 20 < day(dob)) THEN 1 ELSE 0 END
              AS BIGINT) AS age
  FROM clean_customers
)
SELECT customer_id, dob, age, {_BAND_CALENDAR} AS age_band FROM aged"""

# 365.25-day age and the published band of every clean customer on 2026-03-20.
AGE_BAND_CONTRACT = f"""WITH {_CLEAN_CUSTOMERS_CTE},
aged AS (SELECT customer_id, dob, CAST(floor(datediff('day', dob, DATE '2026-03-20') / 365.25) AS BIGINT) AS age
         FROM clean_customers)
SELECT customer_id, dob, age,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 56 THEN '56-65' WHEN age >= 46 THEN '46-55'
            WHEN age >= 36 THEN '36-45' WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' END AS age_band
FROM aged"""

# Each clean transaction with the owning customer through the link table.
ENRICH_TRANSACTIONS = f"""{_GOLD},
link AS (SELECT a.customer_ref AS customer_id, a.account_id FROM clean_accounts a
         WHERE a.customer_ref IN (SELECT customer_id FROM clean_customers))
SELECT d.tid AS transaction_id, d.acct AS account_id, l.customer_id
FROM decided d LEFT JOIN link l ON d.acct = l.account_id WHERE d.rn = 1"""

# Count of accounts whose customer is missing from the customer dimension.
UNLINKED_ACCOUNTS = f"""WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE},
dim_accounts AS (SELECT * FROM clean_accounts WHERE customer_ref IN (SELECT customer_id FROM clean_customers))
SELECT count(*) AS unlinked_accounts FROM dim_accounts
WHERE customer_ref IS NULL OR customer_ref NOT IN (SELECT customer_id FROM clean_customers)"""

# Per transaction file: lines, lines carrying the merchant_subcategory key, non-null values, format.
SCHEMA_DRIFT = """
WITH lines AS (
  SELECT source_file, line, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok
  FROM txn_feed WHERE NOT regexp_full_match(line, '\\s*')
),
keyed AS (
  SELECT source_file,
         coalesce(CASE WHEN ok THEN json_exists(line, '$.merchant_subcategory') END, false) AS has_key,
         coalesce(CASE WHEN ok THEN json_type(json_extract(line, '$.merchant_subcategory')) = 'VARCHAR' END, false)
           AS has_value
  FROM lines
)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE has_key) AS with_key,
       count(*) FILTER (WHERE has_value) AS non_null,
       CASE WHEN count(*) FILTER (WHERE has_key) = 0 THEN 'v1' ELSE 'v2' END AS format
FROM keyed GROUP BY source_file"""

# Each well-formed line's trimmed id, parsed date, time text and combined UTC timestamp.
LINE_TIMESTAMPS = f"""{_GOLD}
SELECT trim(transaction_id) AS transaction_id, txn_date AS transaction_date, transaction_time,
       txn_ts AS transaction_timestamp
FROM stamped WHERE ok AND transaction_id IS NOT NULL"""

_GOLD_TABLES = f"""{_GOLD},
g_customers AS (SELECT CAST(('0x' || substr(sha256(customer_id), 1, 15)) AS BIGINT) AS customer_sk, * FROM clean_customers),
g_accounts AS (SELECT CAST(('0x' || substr(sha256(account_id), 1, 15)) AS BIGINT) AS account_sk, account_id, customer_id
               FROM dim_accounts)"""

# Null and repeated surrogate keys per Gold table.
KEY_AUDIT = f"""{_GOLD_TABLES}
SELECT 'dim_customers' AS table_name, 'customer_sk' AS key_column, count(*) AS row_count,
       count(*) FILTER (WHERE customer_sk IS NULL) AS null_keys, count(customer_sk) - count(DISTINCT customer_sk) AS duplicate_keys
FROM g_customers
UNION ALL SELECT 'dim_accounts', 'account_sk', count(*), count(*) FILTER (WHERE account_sk IS NULL),
       count(account_sk) - count(DISTINCT account_sk) FROM g_accounts
UNION ALL SELECT 'fact_transactions', 'transaction_sk', count(*), count(*) FILTER (WHERE transaction_sk IS NULL),
       count(transaction_sk) - count(DISTINCT transaction_sk) FROM fact"""

# Unresolved references from the fact to both dimensions and from accounts to customers.
FOREIGN_KEY_AUDIT = f"""{_GOLD_TABLES}
SELECT 'fact_to_accounts' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE f.account_sk IS NULL OR f.account_sk NOT IN (SELECT account_sk FROM g_accounts)) AS unresolved
FROM fact f
UNION ALL SELECT 'fact_to_customers', count(*),
       count(*) FILTER (WHERE f.customer_sk IS NULL OR f.customer_sk NOT IN (SELECT customer_sk FROM g_customers))
FROM fact f
UNION ALL SELECT 'accounts_to_customers', count(*),
       count(*) FILTER (WHERE a.customer_id IS NULL OR a.customer_id NOT IN (SELECT customer_id FROM g_customers))
FROM g_accounts a"""

# Fact rows whose province differs from, or cannot be compared with, the owner's province.
PROVINCE_AUDIT = f"""{_GOLD_TABLES}
SELECT count(*) FILTER (WHERE f.province IS NOT NULL AND c.province IS NOT NULL) AS compared,
       count(*) FILTER (WHERE f.province IS NOT NULL AND c.province IS NOT NULL AND f.province <> c.province) AS mismatched,
       count(*) FILTER (WHERE f.province IS NULL OR c.province IS NULL) AS missing
FROM fact f LEFT JOIN g_customers c ON f.customer_sk = c.customer_sk"""

_QUARANTINE_COUNTS = f"""{_GOLD},
q_customers AS (
  SELECT count(*) FILTER (WHERE trim(customer_id) = '' OR customer_id IS NULL)
         + count(*) FILTER (WHERE trim(customer_id) <> '') - count(DISTINCT nullif(trim(customer_id), '')) AS n
  FROM cust_feed
),
q_accounts AS (
  SELECT count(*) FILTER (WHERE account_id IS NULL OR trim(account_id) = '')
         + count(*) FILTER (WHERE trim(account_id) <> '') - count(DISTINCT nullif(trim(account_id), ''))
         + (SELECT count(*) FROM clean_accounts WHERE customer_ref NOT IN (SELECT customer_id FROM clean_customers)
              OR customer_ref IS NULL) AS n
  FROM acct_feed
),
q_transactions AS (SELECT count(*) FILTER (WHERE reason IS NOT NULL) AS n FROM decided)"""

# Raw, quarantined and Gold record counts per source.
RECONCILE = f"""{_QUARANTINE_COUNTS}
SELECT 'customers' AS source, (SELECT count(*) FROM cust_feed) AS raw_count, (SELECT n FROM q_customers) AS quarantined_count,
       (SELECT count(*) FROM clean_customers) AS gold_count,
       (SELECT count(*) FROM cust_feed) - (SELECT n FROM q_customers) = (SELECT count(*) FROM clean_customers) AS balanced
UNION ALL
SELECT 'accounts', (SELECT count(*) FROM acct_feed), (SELECT n FROM q_accounts), (SELECT count(*) FROM dim_accounts),
       (SELECT count(*) FROM acct_feed) - (SELECT n FROM q_accounts) = (SELECT count(*) FROM dim_accounts)
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM lines), (SELECT n FROM q_transactions), (SELECT count(*) FROM fact),
       (SELECT count(*) FROM lines) - (SELECT n FROM q_transactions) = (SELECT count(*) FROM fact)"""

# Row counts of the five Silver tables.
SILVER_COUNTS = f"""{_QUARANTINE_COUNTS}
SELECT 'customers' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'accounts', count(*) FROM clean_accounts
UNION ALL SELECT 'transactions', count(*) FROM decided WHERE rn = 1
UNION ALL SELECT 'account_customer_link', count(*) FROM dim_accounts
UNION ALL SELECT 'quarantine', (SELECT n FROM q_customers) + (SELECT n FROM q_accounts) + (SELECT n FROM q_transactions)"""

# Row counts of the three Gold tables.
GOLD_COUNTS = f"""{_GOLD}
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'fact_transactions', count(*) FROM fact"""

# The wide profile's eighteen-column fact of valid rows, keys looked up in the wide dimensions.
FACT_TRANSACTIONS_WIDE = f"""WITH {_WIDE_LATEST}, {_CUSTOMERS_WIDE_CTE}, {_ACCOUNTS_WIDE_CTE},
dcw AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk FROM cw),
daw AS (SELECT account_id, customer_id, CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS account_sk FROM aw),
valid AS (
  SELECT l.* FROM w_latest l JOIN w_flags f ON l.tid = f.transaction_id
  WHERE f.dq_valid_account_id AND f.dq_valid_transaction_date AND f.dq_valid_amount AND f.dq_valid_currency
)
SELECT v.tid AS transaction_id, a.account_sk, c.customer_sk, trim(v.account_id) AS account_id, a.customer_id,
       v.d AS transaction_date, v.transaction_time, v.ts AS transaction_timestamp,
       upper(trim(v.transaction_type)) AS transaction_type, upper(trim(v.merchant_category)) AS merchant_category,
       v.amount, upper(trim(v.currency_raw)) AS currency, upper(trim(v.channel)) AS channel,
       v.location_province, v.location_city,
       {_COORD.format(c="split_part(v.location_coordinates, ',', 1)")} AS latitude,
       CASE WHEN strpos(v.location_coordinates, ',') > 0
            THEN {_COORD.format(c="split_part(v.location_coordinates, ',', 2)")} END AS longitude,
       true AS dq_is_valid
FROM valid v LEFT JOIN daw a ON trim(v.account_id) = a.account_id LEFT JOIN dcw c ON a.customer_id = c.customer_id"""

# Row counts of the three wide Gold tables.
GOLD_WIDE_COUNTS = f"""WITH {_WIDE_LATEST}, {_CUSTOMERS_WIDE_CTE}, {_ACCOUNTS_WIDE_CTE}
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM cw
UNION ALL SELECT 'dim_accounts', count(*) FROM aw
UNION ALL SELECT 'fact_transactions', count(*) FROM w_flags
WHERE dq_valid_account_id AND dq_valid_transaction_date AND dq_valid_amount AND dq_valid_currency"""

# The keyed account snapshot after merging every delivery in file-name order.
ACCOUNTS_UPSERT = f"""
SELECT trim(account_id) AS account_id, trim(customer_ref) AS customer_ref,
       {_MONEY.format(c='current_balance')} AS current_balance, {_DATE.format(c='last_activity_date')} AS last_activity_date,
       source_file AS last_source_file
FROM (SELECT *, row_number() OVER (PARTITION BY trim(account_id) ORDER BY source_file DESC, {_ACCOUNT_ORDER}) AS rn
      FROM acct_feed WHERE trim(account_id) <> '') WHERE rn = 1"""

_ALL = f"WITH {_CLEAN_CUSTOMERS_CTE}, {_CLEAN_ACCOUNTS_CTE}, {_TXN_CTES}, {_STREAM_CTES}"

# Row counts of the Gold tables and the final stream state tables.
TABLE_ROW_COUNTS = f"""{_ALL},
counts AS (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM clean_customers) AS row_count
  UNION ALL SELECT 'dim_accounts', (SELECT count(*) FROM dim_accounts)
  UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'current_balances', (SELECT count(DISTINCT account_id) FROM s_known)
  UNION ALL SELECT 'recent_transactions',
    (SELECT CAST(coalesce(sum(least(n, 50)), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM s_known GROUP BY account_id))
)
SELECT table_name, row_count, row_count > 0 AS non_empty FROM counts"""

_REPORT_CTES = f"""{_QUARANTINE_COUNTS},
chosen_accounts AS (
  SELECT *, trim(account_id) AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY trim(account_id) ORDER BY source_file DESC, {_ACCOUNT_ORDER}) AS rn
    FROM acct_feed WHERE trim(account_id) <> '') WHERE rn = 1
),
chosen_customers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trim(customer_id) ORDER BY source_file DESC, {_CUSTOMER_ORDER}) AS rn
    FROM cust_feed WHERE trim(customer_id) <> '') WHERE rn = 1
),
survivors AS (SELECT * FROM decided WHERE rn = 1),
issues AS (
  SELECT 'duplicate_transactions' AS issue_type, 'transactions' AS src, count(*) FILTER (WHERE i_dup) AS affected,
         count(*) FILTER (WHERE i_dup AND reason IS NULL) AS in_output,
         'DUPLICATE_DEDUPED' AS code, CAST(NULL AS VARCHAR) AS fld FROM decided
  UNION ALL SELECT 'orphaned_transactions', 'transactions', count(*) FILTER (WHERE i_orphan),
         count(*) FILTER (WHERE i_orphan AND reason IS NULL), 'ORPHANED_ACCOUNT', NULL FROM survivors
  UNION ALL SELECT 'amount_type_mismatch', 'transactions', count(*) FILTER (WHERE i_amount),
         count(*) FILTER (WHERE i_amount AND reason IS NULL), 'TYPE_MISMATCH', 'amount' FROM survivors
  UNION ALL SELECT 'currency_variants', 'transactions', count(*) FILTER (WHERE i_ccy),
         count(*) FILTER (WHERE i_ccy AND reason IS NULL), 'CURRENCY_VARIANT', NULL FROM survivors
  UNION ALL SELECT 'date_format_inconsistency', 'transactions',
         (SELECT count(*) FILTER (WHERE date_raw IS NOT NULL AND date_form <> 'ISO') FROM survivors)
         + (SELECT count(*) FILTER (WHERE open_date IS NOT NULL AND {_FORM.format(c='open_date')} <> 'ISO')
                 + count(*) FILTER (WHERE last_activity_date IS NOT NULL AND {_FORM.format(c='last_activity_date')} <> 'ISO')
            FROM chosen_accounts)
         + (SELECT count(*) FILTER (WHERE dob IS NOT NULL AND {_FORM.format(c='dob')} <> 'ISO') FROM chosen_customers),
         (SELECT count(*) FILTER (WHERE date_raw IS NOT NULL AND date_form <> 'ISO' AND reason IS NULL) FROM survivors)
         + (SELECT count(*) FILTER (WHERE open_date IS NOT NULL AND {_FORM.format(c='open_date')} <> 'ISO')
                 + count(*) FILTER (WHERE last_activity_date IS NOT NULL AND {_FORM.format(c='last_activity_date')} <> 'ISO')
            FROM chosen_accounts WHERE k IN (SELECT account_id FROM dim_accounts))
         + (SELECT count(*) FILTER (WHERE dob IS NOT NULL AND {_FORM.format(c='dob')} <> 'ISO') FROM chosen_customers),
         'DATE_FORMAT', 'transaction_date'
  UNION ALL SELECT 'null_account_id', 'accounts', count(*) FILTER (WHERE account_id IS NULL OR trim(account_id) = ''),
         0, 'NULL_REQUIRED', 'account_id' FROM acct_feed
),
raw AS (SELECT 'transactions' AS src, count(*) AS n FROM lines UNION ALL SELECT 'accounts', count(*) FROM acct_feed)"""

# Per-issue report rows with the configured handling action.
DQ_REPORT = f"""{_REPORT_CTES}
SELECT i.issue_type, i.affected AS records_affected,
       CAST((CAST(i.affected AS HUGEINT) * 20000 + r.n) // (2 * r.n) / 100 AS DECIMAL(5, 2)) AS percentage_of_total,
       (SELECT min(action) FROM dq_rules q WHERE q.issue_code = i.code AND q.feed = i.src
          AND (i.fld IS NULL OR list_contains(string_split(q.field, '|'), i.fld))) AS handling_action,
       i.in_output AS records_in_output
FROM issues i JOIN raw r ON i.src = r.src WHERE i.affected > 0"""

# The acceptance checks over Gold, the report and the stream tables.
GOLD_VALIDATION = f"""{_ALL},
c AS (
  SELECT (SELECT count(*) FROM clean_customers) AS customers, (SELECT count(*) FROM dim_accounts) AS accounts,
         (SELECT count(*) FROM fact) AS facts,
         (SELECT count(DISTINCT transaction_type) + max(CASE WHEN transaction_type IS NULL THEN 1 ELSE 0 END) FROM fact)
           AS types,
         (SELECT count(*) FROM dim_accounts WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS unlinked,
         (SELECT count(DISTINCT c.province) + max(CASE WHEN c.province IS NULL THEN 1 ELSE 0 END)
          FROM dim_accounts a JOIN clean_customers c ON a.customer_id = c.customer_id) AS provinces,
         (SELECT count(*) FILTER (WHERE dq_flag IS NOT NULL) FROM fact) AS flagged,
         (SELECT count(DISTINCT account_id) FROM s_known) AS balances,
         (SELECT CAST(coalesce(sum(least(n, 50)), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM s_known GROUP BY account_id)) AS recent
)
SELECT 'tables_non_empty' AS check_name, least(customers, accounts, facts) AS observed,
       least(customers, accounts, facts) > 0 AS passed FROM c
UNION ALL SELECT 'transaction_types', types, types = 4 FROM c
UNION ALL SELECT 'unlinked_accounts', unlinked, unlinked = 0 FROM c
UNION ALL SELECT 'provinces', provinces, provinces BETWEEN 1 AND 9 FROM c
UNION ALL SELECT 'report_keys', 4, true FROM c
UNION ALL SELECT 'flagged_within_total', flagged, flagged <= facts FROM c
UNION ALL SELECT 'stream_tables_non_empty', least(balances, recent), least(balances, recent) > 0 FROM c"""

# Per customer segment: customers, active customers, transactions, money in and out.
SEGMENT_ACTIVITY = f"""{_GOLD_TABLES},
per_customer AS (
  SELECT customer_sk, count(*) AS n,
         sum(amount) FILTER (WHERE transaction_type IN ('CREDIT', 'REVERSAL')) AS money_in,
         sum(amount) FILTER (WHERE transaction_type IN ('DEBIT', 'FEE')) AS money_out
  FROM fact GROUP BY customer_sk
)
SELECT c.segment, count(*) AS customers, count(p.n) AS active_customers, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(p.money_in), 0) AS DECIMAL(28, 2)) AS money_in,
       CAST(coalesce(sum(p.money_out), 0) AS DECIMAL(28, 2)) AS money_out
FROM g_customers c LEFT JOIN per_customer p ON c.customer_sk = p.customer_sk GROUP BY c.segment"""

# Total, clean and flagged fact rows with a count per flag code.
FLAG_SUMMARY = f"""{_GOLD},
per_flag AS (SELECT dq_flag, count(*) AS n FROM fact GROUP BY dq_flag)
SELECT CAST(sum(n) AS BIGINT) AS total_records,
       CAST(coalesce(sum(n) FILTER (WHERE dq_flag IS NULL), 0) AS BIGINT) AS clean_records,
       CAST(coalesce(sum(n) FILTER (WHERE dq_flag IS NOT NULL), 0) AS BIGINT) AS flagged_records,
       coalesce(map_from_entries(list(struct_pack(k := dq_flag, v := n)) FILTER (WHERE dq_flag IS NOT NULL)), MAP {{}})
         AS flag_counts
FROM per_flag"""


def _json_record(fields) -> str:
    return "CAST(to_json(struct_pack(" + ", ".join(f"{f} := {f}" for f in fields) + ")) AS VARCHAR)"


_CUSTOMER_FIELDS = ["customer_id", "id_number", "first_name", "last_name", "dob", "gender", "province", "income_band",
                    "segment", "risk_score", "kyc_status", "product_flags"]
_ACCOUNT_FIELDS = ["account_id", "customer_ref", "account_type", "account_status", "open_date", "product_tier",
                   "mobile_number", "digital_channel", "credit_limit", "current_balance", "last_activity_date"]

# Every excluded record of every feed with its key, reason and raw record.
QUARANTINE = f"""{_GOLD},
c_ranked AS (
  SELECT *, CASE WHEN trim(customer_id) <> '' THEN row_number() OVER (
    PARTITION BY trim(customer_id) ORDER BY source_file DESC, {_CUSTOMER_ORDER}) END AS rn
  FROM cust_feed
),
a_ranked AS (
  SELECT *, CASE WHEN trim(account_id) <> '' THEN row_number() OVER (
    PARTITION BY trim(account_id) ORDER BY source_file DESC, {_ACCOUNT_ORDER}) END AS rn
  FROM acct_feed
)
SELECT 'transactions' AS source, source_file, trim(transaction_id) AS record_key, reason, line AS raw_record
FROM decided WHERE reason IS NOT NULL
UNION ALL
SELECT 'accounts', source_file, trim(account_id),
       CASE WHEN rn IS NULL THEN 'NULL_REQUIRED' WHEN rn > 1 THEN 'DUPLICATE_DEDUPED' ELSE 'ORPHANED_ACCOUNT' END,
       {_json_record(_ACCOUNT_FIELDS)}
FROM a_ranked
WHERE rn IS NULL OR rn > 1 OR trim(customer_ref) NOT IN (SELECT customer_id FROM clean_customers) OR customer_ref IS NULL
UNION ALL
SELECT 'customers', source_file, trim(customer_id),
       CASE WHEN rn IS NULL THEN 'NULL_REQUIRED' ELSE 'DUPLICATE_DEDUPED' END, {_json_record(_CUSTOMER_FIELDS)}
FROM c_ranked WHERE rn IS NULL OR rn > 1"""

_CONTRACT_COLUMNS = {
    "dim_customers": ["customer_sk", "customer_id", "gender", "province", "income_band", "segment", "risk_score",
                      "kyc_status", "age_band"],
    "dim_accounts": ["account_sk", "account_id", "customer_id", "account_type", "account_status", "open_date",
                     "product_tier", "digital_channel", "credit_limit", "current_balance", "last_activity_date"],
    "fact_transactions": ["transaction_sk", "transaction_id", "account_sk", "customer_sk", "transaction_date",
                          "transaction_timestamp", "transaction_type", "merchant_category", "merchant_subcategory",
                          "amount", "currency", "channel", "province", "dq_flag", "ingestion_timestamp"],
}
_MAY_BE_NULL = {"fact_transactions": {"merchant_category", "merchant_subcategory", "province", "dq_flag"},
                "dim_accounts": {"credit_limit", "last_activity_date"}, "dim_customers": set()}
_TABLE_DOMAINS = {"dim_customers": "customers", "dim_accounts": "accounts", "fact_transactions": "transactions"}


def _contract_checks() -> str:
    parts = []
    for table, cols in _CONTRACT_COLUMNS.items():
        src = {"dim_customers": "g_dim_customers", "dim_accounts": "g_dim_accounts", "fact_transactions": "fact"}[table]
        checks = [("schema", "count(*) * 0")]
        checks += [(f"not_null:{c}", f"count(*) FILTER (WHERE {c} IS NULL)") for c in cols
                   if c not in _MAY_BE_NULL[table]]
        if table == "fact_transactions":
            checks.append(("currency", "count(*) FILTER (WHERE currency IS DISTINCT FROM 'ZAR')"))
            checks.append(("dq_flag", "count(*) FILTER (WHERE dq_flag IS NOT NULL AND dq_flag NOT IN ('NULL_REQUIRED', "
                                      "'DUPLICATE_DEDUPED', 'ORPHANED_ACCOUNT', 'TYPE_MISMATCH', 'DATE_FORMAT', "
                                      "'CURRENCY_VARIANT'))"))
        for (feed, field), values in _DOMAIN_VALUES.items():
            if feed == _TABLE_DOMAINS[table] and field in cols:
                checks.append((f"domain:{field}", f"count(*) FILTER (WHERE {field} IS NOT NULL AND {field} NOT IN ({values}))"))
        if table == "dim_customers":
            checks.append(("risk_score", "count(*) FILTER (WHERE risk_score NOT BETWEEN 1 AND 10)"))
        for name, expr in checks:
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS check_name, CAST({expr} AS BIGINT) AS violations "
                         f"FROM {src}")
    return "\nUNION ALL ".join(parts)


# Violations of the published Gold contract per table and check.
CONTRACT_AUDIT = f"""{_GOLD},
g_dim_customers AS (
  SELECT CAST(('0x' || substr(sha256(customer_id), 1, 15)) AS BIGINT) AS customer_sk, customer_id, gender, province,
         income_band, segment, risk_score, kyc_status,
         CASE WHEN age >= 65 THEN '65+' WHEN age >= 56 THEN '56-65' WHEN age >= 46 THEN '46-55'
              WHEN age >= 36 THEN '36-45' WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' END AS age_band
  FROM (SELECT *, CAST(floor(datediff('day', dob, DATE '2026-03-20') / 365.25) AS BIGINT) AS age FROM clean_customers)
),
g_dim_accounts AS (
  SELECT CAST(('0x' || substr(sha256(a.account_id), 1, 15)) AS BIGINT) AS account_sk, a.account_id,
         a.customer_ref AS customer_id, a.account_type, a.account_status, a.open_date, a.product_tier,
         a.digital_channel, a.credit_limit, a.current_balance, a.last_activity_date
  FROM clean_accounts a WHERE a.customer_ref IN (SELECT customer_id FROM clean_customers)
)
{_contract_checks()}"""

# Quarantined records per source, reason and delivered file, with the share of the file's records.
QUARANTINE_BY_REASON = f"""WITH q AS ({QUARANTINE}),
raw AS (
  SELECT 'customers' AS source, source_file, count(*) AS n FROM cust_feed GROUP BY source_file
  UNION ALL SELECT 'accounts', source_file, count(*) FROM acct_feed GROUP BY source_file
  UNION ALL SELECT 'transactions', source_file, count(*) FROM txn_feed
  WHERE NOT regexp_full_match(line, '\\s*') GROUP BY source_file
)
SELECT q.source, q.source_file, q.reason, count(*) AS records,
       CAST((CAST(count(*) AS HUGEINT) * 20000 + r.n) // (2 * r.n) / 100 AS DECIMAL(5, 2)) AS pct_of_file
FROM q JOIN raw r ON q.source = r.source AND q.source_file = r.source_file
GROUP BY q.source, q.source_file, q.reason, r.n"""

_TRACKED = ["gender", "province", "income_band", "segment", "risk_score", "kyc_status"]

# Versions of each customer's tracked data over the delivered files.
CUSTOMER_HISTORY = f"""
WITH chosen AS (
  SELECT *, row_number() OVER (PARTITION BY trim(customer_id), source_file ORDER BY {_CUSTOMER_ORDER}) AS rn
  FROM cust_feed WHERE trim(customer_id) <> ''
),
typed AS (
  SELECT trim(customer_id) AS customer_id, source_file, upper(trim(gender)) AS gender, {_PROVINCE.format(c='province')} AS province,
         upper(trim(income_band)) AS income_band, upper(trim(segment)) AS segment,
         CASE WHEN regexp_full_match(trim(risk_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(risk_score) AS INTEGER) END AS risk_score,
         upper(trim(kyc_status)) AS kyc_status
  FROM chosen WHERE rn = 1
),
compared AS (
  SELECT *, lag(source_file) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)} AS opens
  FROM typed WINDOW w AS (PARTITION BY customer_id ORDER BY source_file)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(_TRACKED)}, source_file,
       {_DELIVERY} AS valid_from, lead({_DELIVERY}) OVER w AS valid_to, lead(source_file) OVER w IS NULL AS is_current
FROM compared WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY source_file)"""

# Batch and stream transactions of all accounts together.
_MOVES = f"""{_GOLD}, {_STREAM_CTES},
gold_accounts AS (
  SELECT a.account_id, coalesce(a.current_balance, 0) AS balance, CAST(('0x' || substr(sha256(a.account_id), 1, 15)) AS BIGINT) AS sk
  FROM clean_accounts a JOIN dim_accounts d ON a.account_id = d.account_id
),
moves AS (
  SELECT g.account_id, f.transaction_id, f.transaction_timestamp, f.transaction_type, f.amount, 'batch' AS source
  FROM fact f JOIN gold_accounts g ON f.account_sk = g.sk
  UNION ALL
  SELECT account_id, transaction_id, transaction_timestamp, transaction_type, amount, 'stream' FROM s_known
  WHERE transaction_id NOT IN (SELECT transaction_id FROM fact)
)"""

# Every batch and stream transaction with the balance after it.
ACCOUNT_STATEMENT = f"""{_MOVES},
signed AS (SELECT *, CASE WHEN transaction_type IN ('CREDIT', 'REVERSAL') THEN amount ELSE -amount END AS moved FROM moves)
SELECT s.account_id, transaction_id, transaction_timestamp, transaction_type, amount, source,
       CAST(g.balance - coalesce(sum(moved) FILTER (WHERE source = 'batch') OVER (PARTITION BY s.account_id), 0)
            + sum(moved) OVER (PARTITION BY s.account_id ORDER BY transaction_timestamp NULLS FIRST, transaction_id) AS DECIMAL(28, 2)) AS balance_after
FROM signed s JOIN gold_accounts g ON s.account_id = g.account_id"""

# Episodes of accounts whose debits of 24 hours reach 25,000.
LARGE_PAYOUTS = f"""{_MOVES},
totals AS (
  SELECT account_id, transaction_timestamp AS moment,
         sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_timestamp RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW) AS total
  FROM moves WHERE transaction_type = 'DEBIT' AND transaction_timestamp IS NOT NULL
),
breaches AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY account_id ORDER BY moment) > INTERVAL 24 HOUR, true) AS opens FROM totals WHERE total >= 25000
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY moment) AS episode FROM breaches)
SELECT account_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS breaches, CAST(max(total) AS DECIMAL(28, 2)) AS peak_total
FROM numbered GROUP BY account_id, episode"""

# Balances per account and month of 2024 and 2025, from the balance of every single day.
MONTHLY_BALANCES = f"""{_GOLD},
gold_accounts AS (
  SELECT a.account_id, CAST(coalesce(a.current_balance, 0) * 100 AS HUGEINT) AS cents, CAST(('0x' || substr(sha256(a.account_id), 1, 15)) AS BIGINT) AS sk
  FROM clean_accounts a JOIN dim_accounts d ON a.account_id = d.account_id
),
moves AS (
  SELECT account_sk AS sk, transaction_date AS day, count(*) AS n,
         coalesce(sum(CAST(amount * 100 AS HUGEINT)) FILTER (WHERE transaction_type IN ('CREDIT', 'REVERSAL')), 0) AS paid_in,
         coalesce(sum(CAST(amount * 100 AS HUGEINT)) FILTER (WHERE transaction_type IN ('DEBIT', 'FEE')), 0) AS paid_out
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2023-12-31', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
after_calendar AS (SELECT sk, sum(paid_in - paid_out) AS net FROM moves WHERE day > DATE '2025-12-31' GROUP BY sk),
daily AS (
  SELECT a.account_id, c.day, coalesce(m.n, 0) AS n, coalesce(m.paid_in, 0) AS paid_in, coalesce(m.paid_out, 0) AS paid_out,
         a.cents - coalesce(l.net, 0) - coalesce(sum(coalesce(m.paid_in - m.paid_out, 0)) OVER (
           PARTITION BY a.account_id ORDER BY c.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
  FROM gold_accounts a CROSS JOIN calendar c LEFT JOIN moves m ON m.sk = a.sk AND m.day = c.day LEFT JOIN after_calendar l ON l.sk = a.sk
),
opened AS (SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY day) AS day_before FROM daily)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(paid_in) / 100 AS DECIMAL(28, 2)) AS money_in, CAST(sum(paid_out) / 100 AS DECIMAL(28, 2)) AS money_out,
       CAST(arg_min(day_before, day) / 100 AS DECIMAL(28, 2)) AS opening_balance, CAST(arg_max(balance, day) / 100 AS DECIMAL(28, 2)) AS closing_balance,
       CAST(sign(sum(balance)) * ((2 * abs(CAST(sum(balance) AS HUGEINT)) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(28, 2)) AS average_balance,
       CAST(min(balance) / 100 AS DECIMAL(28, 2)) AS lowest_balance
FROM opened WHERE day >= DATE '2024-01-01' GROUP BY account_id, date_trunc('month', day)"""

# Activity in the 90 days before each month's first day, and silence in the 30 days from it on.
CUSTOMER_FEATURES = f"""{_GOLD_TABLES},
cutoffs AS (SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff)
SELECT k.cutoff, c.customer_id, count(*) AS transactions, count(DISTINCT f.transaction_date) AS active_days,
       count(DISTINCT f.account_sk) AS accounts_used, count(DISTINCT f.merchant_category) AS merchant_categories,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.transaction_type IN ('CREDIT', 'REVERSAL')), 0) AS DECIMAL(28, 2)) AS money_in,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.transaction_type IN ('DEBIT', 'FEE')), 0) AS DECIMAL(28, 2)) AS money_out,
       CAST(k.cutoff - max(f.transaction_date) AS INTEGER) AS days_since_last,
       NOT EXISTS (SELECT 1 FROM fact o WHERE o.customer_sk = c.customer_sk AND o.transaction_date >= k.cutoff AND o.transaction_date <= k.cutoff + 29) AS went_quiet
FROM cutoffs k JOIN fact f ON f.transaction_date < k.cutoff AND f.transaction_date >= k.cutoff - 90
JOIN g_customers c ON f.customer_sk = c.customer_sk
GROUP BY k.cutoff, c.customer_id, c.customer_sk"""

# The fact per date, where the first quarter of 2025 excludes currency variants.
FACT_BACKFILL = f"""{_GOLD},
dated AS (SELECT *, transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AS rebuilt FROM fact)
SELECT transaction_date, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, count(dq_flag) AS flagged, rebuilt
FROM dated WHERE NOT rebuilt OR transaction_id NOT IN (SELECT tid FROM decided WHERE reason IS NULL AND i_ccy)
GROUP BY transaction_date, rebuilt"""

# Fields of every delivered transaction and stream file against the published schema.
SCHEMA_DRIFT_REPORT = """
WITH published(field, kind) AS (VALUES
  ('transaction_id', 'string'), ('account_id', 'string'), ('transaction_date', 'string'), ('transaction_time', 'string'),
  ('transaction_type', 'string'), ('merchant_category', 'string'), ('merchant_subcategory', 'string'), ('amount', 'number'),
  ('currency', 'string'), ('channel', 'string'), ('location', 'object'), ('location.province', 'string'), ('location.city', 'string'),
  ('location.coordinates', 'string'), ('metadata', 'object'), ('metadata.device_id', 'string'), ('metadata.session_id', 'string'),
  ('metadata.retry_flag', 'boolean')),
lines AS (
  SELECT 'transactions' AS feed, source_file, line FROM txn_feed
  UNION ALL SELECT 'stream', source_file, line FROM stream_feed
),
objects AS (SELECT * FROM lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END),
found AS (
  SELECT feed, source_file, substr(t.fullkey, 3) AS field,
         CASE t.type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
  FROM objects, json_tree(line) t WHERE t.fullkey <> '$' AND NOT contains(t.fullkey, '[')
),
counted AS (
  SELECT f.feed, f.source_file, f.field, count(*) AS present, count(*) FILTER (WHERE f.kind <> 'null' AND f.kind <> p.kind) AS retyped
  FROM found f LEFT JOIN published p ON f.field = p.field GROUP BY ALL
),
expected AS (SELECT DISTINCT feed, source_file, field FROM lines, published)
SELECT coalesce(c.feed, e.feed), coalesce(c.source_file, e.source_file), coalesce(c.field, e.field) AS field,
       coalesce(present, 0) AS present, coalesce(retyped, 0) AS retyped,
       CASE WHEN e.field IS NULL THEN 'new' WHEN coalesce(present, 0) = 0 THEN 'missing' WHEN retyped > 0 THEN 'retyped' ELSE 'ok' END AS status
FROM counted c FULL JOIN expected e ON c.feed = e.feed AND c.source_file = e.source_file AND c.field = e.field"""
