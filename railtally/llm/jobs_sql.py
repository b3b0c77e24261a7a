"""DuckDB SQL equivalents for the corpus job outputs that involve no model or random sampling."""

from railtally.llm.jobs import SOURCE_WEIGHTS, URL_RULES

_URL_RULE_VALUES = ", ".join(str(tuple(rule)) for rule in URL_RULES)

URL_RULINGS = f"""
WITH rule(verdict, domain, prefix) AS (VALUES {_URL_RULE_VALUES}),
url AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       arg_max(verdict, length(domain || prefix)) AS verdict
FROM url
LEFT JOIN rule ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

ARCHIVE_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id = last_id, 'response', 'revisit') AS record_type,
       nullif(last_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
"""

SOURCE_TARGETS = rf"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           {list(SOURCE_WEIGHTS)}[
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(SOURCE_WEIGHTS)} + 1
           ] AS weight
    FROM sized GROUP BY source
),
level AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER fullest_first - source_size))
           / (sum(weight) OVER () - sum(weight) OVER fullest_first + weight) AS words
    FROM weighted
    WINDOW fullest_first AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(words) FROM level))::DOUBLE AS target
FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
"""
