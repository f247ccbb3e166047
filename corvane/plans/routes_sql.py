"""Independent DuckDB SQL reference queries for testing the route jobs."""

_GRAPH = """
edges AS (FROM flight_segments WHERE origin IS NOT NULL AND dest IS NOT NULL),
ends AS (
    FROM (SELECT report_year, origin AS airport, origin_city_name AS city FROM flight_segments
          UNION SELECT report_year, dest, dest_city_name FROM flight_segments)
    WHERE airport IS NOT NULL
),
airports AS (
    SELECT airport, min(city) AS city, count(DISTINCT city) AS n_names FROM ends GROUP BY airport
)"""


def _pagerank(partition_expr: str) -> str:
    """Build SQL for ten unrolled PageRank iterations, partitioned by ``partition_expr``."""
    iteration_ctes = [f"""step{i} AS MATERIALIZED (
            SELECT graph, airport, 0.15 + 0.85 * sum(inflow) AS value
            FROM (SELECT graph, dest AS airport, value * share AS inflow
                  FROM shares JOIN step{i - 1} USING (graph, airport)
                  UNION ALL SELECT graph, airport, 0 FROM step0)
            GROUP BY graph, airport
        )""" for i in range(1, 11)]
    return f"""
    WITH {_GRAPH},
    shares AS MATERIALIZED (
        SELECT graph, origin AS airport, dest, n / sum(n) OVER (PARTITION BY graph, origin) AS share
        FROM (SELECT {partition_expr} AS graph, origin, dest, count(*) AS n FROM edges GROUP BY 1, 2, 3)
    ),
    step0 AS MATERIALIZED (
        SELECT DISTINCT {partition_expr} AS graph, airport, 1::DOUBLE AS value
        FROM ends WHERE graph IS NOT NULL
    ),
    {", ".join(iteration_ctes)}
    SELECT graph, airport, value / avg(value) OVER (PARTITION BY graph) AS pagerank FROM step10
    """


# Find the busiest airport's component first to keep the remaining transitive closure small.
_COMPONENTS = f"""RECURSIVE {_GRAPH},
routes AS (SELECT DISTINCT origin, dest FROM edges),
hub AS (SELECT origin FROM routes GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
onward(airport) AS (FROM hub UNION SELECT dest FROM onward JOIN routes ON origin = airport),
backward(airport) AS (FROM hub UNION SELECT origin FROM backward JOIN routes ON dest = airport),
core AS (SELECT airport FROM onward JOIN backward USING (airport)),
outer_routes AS (FROM routes WHERE dest NOT IN (FROM core)),
reach(airport, other) AS (
    SELECT airport, airport FROM airports ANTI JOIN core USING (airport)
    UNION SELECT airport, dest FROM reach JOIN outer_routes ON origin = other
),
components AS (
    FROM (SELECT airport, min(airport) OVER () AS component FROM core
          UNION ALL
          SELECT a.airport, min(a.other)
          FROM reach a JOIN reach b ON a.airport = b.other AND a.other = b.airport GROUP BY 1)
)"""

_TRIANGLES = f"""{_GRAPH},
links AS (
    SELECT DISTINCT least(origin, dest) AS a, greatest(origin, dest) AS b
    FROM edges WHERE origin <> dest
),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS airport
    FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
)"""

TYPED_SEGMENTS = r"""
WITH typed AS (
    SELECT origin, origin_city_name, dest, dest_city_name, carrier,
           [report_year, report_month, flights, passengers, distance] AS given,
           [try_cast(regexp_extract(text, '^ *([0-9]{1,4}) *$', 1) AS INT)
            FOR text IN given[1:2]] AS whole,
           [try_cast(regexp_extract(text, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
            FOR text IN given[3:5]] AS amounts
    FROM flight_segments
)
SELECT origin, origin_city_name, dest, dest_city_name, carrier,
       whole[1] AS report_year, whole[2] AS report_month,
       amounts[1] AS flights, amounts[2] AS passengers, amounts[3] AS distance,
       (list_count(given) - list_count(whole) - list_count(amounts))::INT AS n_bad
FROM typed
"""

AIRPORT_VERTICES = f"WITH {_GRAPH} SELECT airport, city, n_names FROM airports"

ROUTE_EDGE_WEIGHTS = f"""
WITH {_GRAPH}
SELECT origin, dest, count(*) AS n_edges,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM edges GROUP BY origin, dest
"""

ROUTE_ENDPOINT_AUDIT = f"""
WITH {_GRAPH}
SELECT dest AS airport, count(*) AS n_edges, count(DISTINCT origin) AS n_origins
FROM edges WHERE dest NOT IN (SELECT origin FROM flight_segments WHERE origin IS NOT NULL)
GROUP BY dest
"""

AIRPORT_DEGREES = f"""
WITH {_GRAPH}
SELECT airport, coalesce(arriving, 0) AS in_degree, coalesce(leaving, 0) AS out_degree
FROM (SELECT dest AS airport, count(*) AS arriving FROM edges GROUP BY 1)
FULL JOIN (SELECT origin AS airport, count(*) AS leaving FROM edges GROUP BY 1) USING (airport)
"""

CITY_DEGREE_LEADERS = """
WITH trips AS (
    FROM flight_segments WHERE origin_city_name IS NOT NULL AND dest_city_name IS NOT NULL
),
counts AS (
    SELECT 'out_degree' AS measure, origin_city_name AS city, count(*) AS degree
    FROM trips GROUP BY 2
    UNION ALL SELECT 'in_degree', dest_city_name, count(*) FROM trips GROUP BY 2
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY degree DESC, city) AS rank,
       city, degree
FROM counts QUALIFY rank <= 5
"""

CARRIER_TOP_AIRPORTS = f"""
WITH {_GRAPH}
SELECT carrier, row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, origin) AS rank,
       origin AS airport, count(*) AS out_degree, count(DISTINCT dest) AS n_destinations
FROM edges WHERE carrier IS NOT NULL GROUP BY carrier, origin QUALIFY rank <= 5
"""

AIRPORT_PAGERANK = f"SELECT airport, pagerank FROM ({_pagerank('true')})"

YEARLY_PAGERANK_LEADERS = f"""
SELECT graph AS report_year,
       row_number() OVER (PARTITION BY graph ORDER BY round(pagerank, 6) DESC, airport) AS rank,
       airport, pagerank
FROM ({_pagerank("report_year")}) QUALIFY rank <= 5
"""

AIRPORT_STRONG_COMPONENTS = f"""
WITH {_COMPONENTS} SELECT airport, city, component FROM airports JOIN components USING (airport)
"""

STRONG_COMPONENT_SUMMARY = f"""
WITH {_COMPONENTS},
sizes AS (SELECT component, count(*) AS n_airports FROM components GROUP BY component),
ties AS (
    SELECT a.component AS source, b.component AS target
    FROM edges JOIN components a ON a.airport = origin JOIN components b ON b.airport = dest
)
SELECT component, row_number() OVER (ORDER BY n_airports DESC, component) AS rank, n_airports,
       (SELECT count(*) FROM ties WHERE source = target AND source = component) AS n_inner,
       (SELECT count(*) FROM ties WHERE source <> target AND target = component) AS n_in,
       (SELECT count(*) FROM ties WHERE source <> target AND source = component) AS n_out
FROM sizes
"""

AIRPORT_TRIANGLES = f"""
WITH {_TRIANGLES}
SELECT airport, city, count(corners.airport) AS triangles
FROM airports LEFT JOIN corners USING (airport) GROUP BY 1, 2
"""

EXACT_TRIANGLE_TOTAL = f"""
WITH {_TRIANGLES}
SELECT (SELECT count(*) FROM airports) AS n_airports, (SELECT count(*) FROM links) AS n_links,
       count(*) // 3 AS triangles
FROM corners
"""

ROUTE_GRAPH_REPORT = f"""
WITH scores AS (
    SELECT 'pagerank' AS measure, airport, pagerank AS score FROM ({AIRPORT_PAGERANK})
    UNION ALL SELECT 'out_degree', airport, out_degree FROM ({AIRPORT_DEGREES}) WHERE out_degree > 0
    UNION ALL SELECT 'in_degree', airport, in_degree FROM ({AIRPORT_DEGREES}) WHERE in_degree > 0
    UNION ALL SELECT 'triangles', airport, triangles FROM ({AIRPORT_TRIANGLES})
    UNION ALL
    SELECT 'component_size', component, count(*) FROM ({AIRPORT_STRONG_COMPONENTS}) GROUP BY 2
)
SELECT measure,
       row_number() OVER (PARTITION BY measure ORDER BY round(score, 6) DESC, airport) AS rank,
       airport, city, score
FROM scores JOIN ({AIRPORT_VERTICES}) USING (airport) QUALIFY rank <= 5
"""

CITY_GRAPH_REPORT = f"""
WITH flight_segments AS (
    SELECT * REPLACE (origin_city_name AS origin, dest_city_name AS dest) FROM main.flight_segments
)
SELECT measure, rank, airport AS city, score FROM ({ROUTE_GRAPH_REPORT})
"""
