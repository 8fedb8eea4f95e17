"""Brute-force nearest-neighbour queries for phones in DuckDB SQL."""

PHONE_NEAREST_NEIGHBOURS = """
WITH usable AS (
    SELECT * FROM phones WHERE weight_g IS NOT NULL AND price IS NOT NULL
), nearest AS (
    SELECT own.phone_id,
           min({distance: sqrt((own.weight_g - other.weight_g) ** 2 + (own.price - other.price) ** 2),
                id: other.phone_id, tier: other.tier}, 3) AS found
    FROM usable AS own JOIN usable AS other ON own.phone_id <> other.phone_id
    WHERE other.tier IN (0, 1) GROUP BY own.phone_id
)
SELECT phone_id, place::INT AS neighbour_rank, found[place].id AS neighbour_id,
       found[place].tier AS neighbour_tier, found[place].distance AS distance
FROM nearest JOIN generate_series(1, 3) AS places (place) ON place <= len(found)"""

PHONE_TIER_RUN = f"""
SELECT phone_id, (avg(neighbour_tier) > 0.5)::INT AS predicted_tier,
       greatest(sum(neighbour_tier), sum(1 - neighbour_tier))::INT AS votes,
       if(predicted_tier = 1, 'Expensive', 'Cheap') AS category
FROM ({PHONE_NEAREST_NEIGHBOURS}) JOIN phones USING (phone_id)
WHERE tier IS NULL GROUP BY phone_id"""
