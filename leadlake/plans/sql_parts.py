"""Pieces of the SQL statements that state what the jobs return, in DuckDB's dialect.

They run over the raw tables registered as views under their names and serve as independent
statements of the results that the Spark plans are tested against.
"""

# White space and line terminators stripped by the forms' trim (RE2 class).
WS = r"[\x{0009}-\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"coalesce({x}, '')"


AMOUNTS = "('10萬-20萬', '20萬-30萬', '30萬-50萬', '50萬-100萬')"
BLOCKED = "('警示戶', '是', 'yes', 'true', '1')"
CLEAR = "('非警示戶', '不是警示戶', '否', 'no', 'false', '0')"

_ORDER = (
    "received_at, submitted_at NULLS LAST, view_id NULLS LAST, session_id NULLS LAST, site_id NULLS LAST, form_variant NULLS LAST, "
    "landing_variant NULLS LAST, business_type NULLS LAST, name NULLS LAST, age NULLS LAST, phone NULLS LAST, line_id NULLS LAST, "
    "q2_bank_status NULLS LAST, q3_amount_needed NULLS LAST, source_url NULLS LAST, user_agent NULLS LAST"
)
JUDGED = f"""judged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY {_ORDER}) AS rn, count(*) OVER (PARTITION BY lead_id) AS n_rows
    FROM submissions) WHERE rn = 1)"""

C_ERRORS = f"""list_filter([
    CASE WHEN {trim(blank('name'))} = '' THEN 'name:missing' END,
    CASE WHEN NOT coalesce(regexp_matches({trim(blank('age'))}, '^[0-9]{{1,3}}\\z') AND try_cast({trim(blank('age'))} AS INTEGER) BETWEEN 1 AND 120, false) THEN 'age:invalid' END,
    CASE WHEN {blank('q2_bank_status')} = '' THEN 'warning_account:missing' END,
    CASE WHEN {blank('q2_bank_status')} = '警示戶' THEN 'warning_account:blocked' END,
    CASE WHEN NOT coalesce(q3_amount_needed IN {AMOUNTS}, false) THEN 'amount:invalid' END], lambda x: x IS NOT NULL)"""

H_BLOCKED = f"lower({trim(blank('q2_bank_status'))}) IN {BLOCKED}"
H_CLEAR = f"lower({trim(blank('q2_bank_status'))}) IN {CLEAR}"

H_ERRORS = f"""list_filter([
    CASE WHEN {trim(blank('name'))} = '' THEN 'name:missing' END,
    CASE WHEN {trim(blank('phone'))} = '' THEN 'phone:missing' END,
    CASE WHEN {trim(blank('age'))} = '' THEN 'age:missing' END,
    CASE WHEN {trim(blank('line_id'))} = '' THEN 'line_id:missing' END,
    CASE WHEN {blank('q2_bank_status')} = '' THEN 'warning_account:missing' END,
    CASE WHEN {H_BLOCKED} THEN 'warning_account:blocked' END,
    CASE WHEN NOT coalesce(q3_amount_needed IN {AMOUNTS}, false) THEN 'amount:invalid' END], lambda x: x IS NOT NULL)"""

ERRORS = f"CASE form_variant WHEN 'C' THEN {C_ERRORS} WHEN 'H' THEN {H_ERRORS} ELSE ['form_variant:invalid'] END"

DECIDED = f"""decided AS (
  SELECT j.*, {ERRORS} AS errors, len({ERRORS}) = 0 AS accepted, l.id IS NOT NULL AS already_stored
  FROM judged j LEFT JOIN (SELECT DISTINCT id FROM leads) l ON l.id = j.lead_id)"""


def decode(x: str) -> str:
    return f"url_decode(replace({x}, '+', ' '))"


def query_pairs(url: str) -> str:
    """list of struct(k, v) of the decoded query pairs of ``url``."""
    base = f"split_part({url}, '#', 1)"
    q = f"CASE WHEN strpos({base}, '?') > 0 THEN substr({base}, strpos({base}, '?') + 1) ELSE '' END"
    key = decode("CASE WHEN strpos(p, '=') > 0 THEN substr(p, 1, strpos(p, '=') - 1) ELSE p END")
    value = decode("CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) ELSE '' END")
    return f"CASE WHEN {url} IS NULL THEN NULL ELSE list_transform(list_filter(string_split({q}, '&'), lambda p: p <> ''), lambda p: {{'k': {key}, 'v': {value}}}) END"


def first_value(pairs: str, key: str) -> str:
    return f"list_filter({pairs}, lambda x: x.k = '{key}')[1].v"


TRACKING_KEYS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "source", "fbclid", "ttclid")


def traffic_source(pairs: str) -> str:
    explicit = f"coalesce(nullif({first_value(pairs, 'utm_source')}, ''), {first_value(pairs, 'source')}, '')"
    return (
        f"CASE WHEN {trim(explicit)} <> '' THEN substr({trim(explicit)}, 1, 80) "
        f"WHEN coalesce({first_value(pairs, 'fbclid')}, '') <> '' THEN 'FB' "
        f"WHEN coalesce({first_value(pairs, 'ttclid')}, '') <> '' THEN 'TikTok' END"
    )


DEVICE = """CASE
    WHEN lower(coalesce(user_agent, '')) LIKE '%ipad%' OR lower(coalesce(user_agent, '')) LIKE '%tablet%' THEN '平板'
    WHEN lower(coalesce(user_agent, '')) LIKE '%iphone%' OR lower(coalesce(user_agent, '')) LIKE '%ipod%' THEN '手機（iPhone）'
    WHEN lower(coalesce(user_agent, '')) LIKE '%android%' THEN CASE WHEN lower(coalesce(user_agent, '')) LIKE '%mobile%' THEN '手機（Android）' ELSE '平板（Android）' END
    WHEN lower(coalesce(user_agent, '')) LIKE '%windows%' THEN '桌機（Windows）'
    WHEN lower(coalesce(user_agent, '')) LIKE '%macintosh%' OR lower(coalesce(user_agent, '')) LIKE '%mac os x%' THEN '桌機（macOS）'
    WHEN lower(coalesce(user_agent, '')) LIKE '%linux%' THEN '桌機（Linux）'
    ELSE '其他設備' END"""


def _has(s: str) -> str:
    return f"contains(lower(coalesce(user_agent, '')), '{s}')"


BROWSER = f"""CASE
    WHEN {_has('fban')} OR {_has('fbav')} OR {_has('fb_iab')} THEN 'Facebook 內建瀏覽器'
    WHEN {_has('instagram')} THEN 'Instagram 內建瀏覽器'
    WHEN {_has('line/')} THEN 'LINE 內建瀏覽器'
    WHEN {_has('edg/')} THEN 'Microsoft Edge'
    WHEN {_has('crios/')} THEN 'Google Chrome（iOS）'
    WHEN {_has('chrome/')} THEN 'Google Chrome'
    WHEN {_has('fxios/')} THEN 'Firefox（iOS）'
    WHEN {_has('firefox/')} THEN 'Firefox'
    WHEN {_has('safari/')} THEN 'Safari'
    ELSE '其他瀏覽器' END"""
