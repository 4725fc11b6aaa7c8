"""DuckDB reference SQL for the company name queries."""

from tablewash.queries.common_sql import key, plain

SORTED_COMPANY_LIST = f"""
SELECT row_number() OVER (ORDER BY company_key) AS position, min(company) AS company, count(*) AS row_count
FROM (SELECT company, {key("company")} AS company_key FROM layoffs_raw WHERE company IS NOT NULL) GROUP BY company_key
"""

_NAMES_CTE = f"""
names AS MATERIALIZED (
    SELECT {plain("company")} AS name, count(*) AS row_count,
           list(DISTINCT nullif({plain("location")}, '')) AS locations,
           list(DISTINCT nullif({plain("industry")}, '')) AS industries
    FROM layoffs_raw WHERE name <> '' GROUP BY 1
)"""

LOOKALIKE_COMPANIES = f"""
WITH {_NAMES_CTE}
SELECT s.name AS short_name, l.name AS long_name, list_has_any(s.locations, l.locations) AS same_location,
       list_has_any(s.industries, l.industries) AS same_industry
FROM names s JOIN names l
  ON split_part(s.name, ' ', 1) = split_part(l.name, ' ', 1) AND starts_with(l.name, s.name || ' ')
"""

# Two distinct names have an edit distance of 1 if they share a prefix and suffix separated by at most one character.
_ONE_EDIT_PAIRS_CTE = """
gaps AS MATERIALIZED (
    SELECT name, row_count, left(name, cut) AS head, substr(name, cut + gap + 1) AS tail
    FROM (SELECT *, unnest([0, 1]) AS gap FROM (SELECT *, unnest(range(length(name) + 1)) AS cut FROM names))
), slips AS MATERIALIZED (
    SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.row_count AS rows_a, b.row_count AS rows_b
    FROM gaps a JOIN gaps b USING (head, tail) WHERE a.name <> b.name
)"""

MISSPELLED_COMPANIES = (
    f"WITH {_NAMES_CTE}, {_ONE_EDIT_PAIRS_CTE} FROM slips WHERE name_a < name_b"
)

COMPANY_NAME_CLUSTERS = f"""
WITH RECURSIVE {_NAMES_CTE}, {_ONE_EDIT_PAIRS_CTE}, reach AS (
    SELECT name AS origin, name FROM names
    UNION
    SELECT origin, name_b FROM reach JOIN slips ON name_a = name
)
SELECT origin AS company_name, max(row_count) FILTER (name = origin) AS row_count,
       first(name ORDER BY names.row_count DESC, name) AS proposed_name, count(*) AS cluster_size,
       sum(names.row_count)::BIGINT AS cluster_rows
FROM reach JOIN names USING (name) GROUP BY origin
"""
