"""DuckDB SQL implementation of the URL filter, over the ``captures`` and ``entries`` tables.

Paths must not contain backslashes, percent-encoding, or ``.`` and ``..`` segments.
"""

JUDGED_CAPTURES = r"""
WITH cleaned AS (
    SELECT coalesce(list_name, '') AS list_name,
           trim(lower(domain), '. ') AS domain,
           rtrim(regexp_replace('/' || coalesce(path, ''), '/+', '/', 'g'), '/') AS path,
           lower(action) AS action, effective_at, expires_at
    FROM entries
), standing AS (
    SELECT * FROM cleaned
    WHERE domain <> '' AND effective_at IS NOT NULL AND action IN ('block', 'allow', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY list_name, domain, path, effective_at
        ORDER BY action <> 'block', action <> 'allow', expires_at DESC NULLS FIRST) = 1
), intervals AS (
    SELECT *, least(expires_at, lead(effective_at) OVER (
        PARTITION BY list_name, domain, path ORDER BY effective_at)) AS valid_to
    FROM standing
), fetches AS MATERIALIZED (
    SELECT row_number() OVER () AS number, page_id, url, fetched_at,
           trim(lower(regexp_extract(url, '^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)', 1)), '. ') AS host,
           regexp_replace(regexp_extract(url, '//[^/?#]*([^?#]*)', 1), '/+', '/', 'g') AS location
    FROM captures
)
SELECT page_id, url, fetched_at,
       coalesce(action, if(host <> '' AND fetched_at IS NOT NULL, 'unlisted', 'unknown'))
           AS decision,
       list_name, domain || path AS pattern, effective_at AS valid_from, valid_to,
       count(action) OVER (PARTITION BY number) AS n_active
FROM fetches LEFT JOIN intervals
  ON ends_with('.' || host, '.' || domain) AND starts_with(location || '/', path || '/')
 AND action <> 'remove' AND fetched_at >= effective_at AND coalesce(fetched_at < valid_to, true)
QUALIFY row_number() OVER (
    PARTITION BY number
    ORDER BY length(domain) DESC, length(path) DESC, action <> 'block', list_name) = 1
"""
