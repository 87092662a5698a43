"""Reference DuckDB SQL for the audits in ``queries``, written without their blocking optimizations."""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, lang_n::HUGEINT AS lang_n, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
    UNION ALL SELECT DISTINCT lang, source, '', 0, 1, 1 FROM docs
), parts AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
    SELECT concat(a.name, b.name, c.name, d.name, e.name) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), walked AS (
    SELECT *, filter_order[step] AS filter, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
        sum(if(is_gone OR fails, 0, n))::BIGINT AS kept,
        sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = walked.filter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost,
        walked.filter
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE ("filter"), (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley, "filter" FROM counted
"""
