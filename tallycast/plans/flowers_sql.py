"""DuckDB SQL for brute-force k-NN classification of flower species."""

from tallycast.plans.common_sql import class_scores, split

VALID_FLOWERS = """
SELECT * FROM flowers
WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
  AND isfinite(petal_length) AND isfinite(petal_width)"""

SPLIT_FLOWERS = split(VALID_FLOWERS, "flower_id")

FLOWER_KNN_REPORT = f"""
WITH specimens AS ({SPLIT_FLOWERS}), nearest AS (
    SELECT own.flower_id, own.species AS actual,
           unnest(min({{squared: (own.sepal_length - other.sepal_length) ** 2
                                + (own.sepal_width - other.sepal_width) ** 2
                                + (own.petal_length - other.petal_length) ** 2
                                + (own.petal_width - other.petal_width) ** 2,
                       id: other.flower_id, species: other.species}}, 3)).species AS vote
    FROM specimens AS own JOIN specimens AS other ON own.is_test AND NOT other.is_test
    GROUP BY own.flower_id, own.species
), outcomes AS (
    SELECT actual::VARCHAR AS actual, vote::VARCHAR AS predicted
    FROM nearest GROUP BY flower_id, actual, vote
    QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY count(*) DESC, vote) = 1
), classes (class_name) AS (SELECT actual FROM outcomes UNION SELECT predicted FROM outcomes)
SELECT * FROM ({class_scores("classes", "outcomes")})"""
