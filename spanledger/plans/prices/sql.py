"""DuckDB reference queries for the price jobs. See ``spanledger.functions.sql``."""

CANDLES = """
    SELECT token_address, provider, hour, first(price ORDER BY quoted_at, price) AS open, max(price) AS high,
        min(price) AS low, last(price ORDER BY quoted_at, price) AS close, count(*) AS quotes
    FROM (SELECT DISTINCT token_address, hour, provider, quoted_at, price FROM token_prices)
    WHERE price > 0 AND isfinite(price) GROUP BY ALL"""

_FILLED_WITH_NATIVE_COIN = """
    WITH own AS (
        SELECT token_address, date_trunc('hour', hour) AS source_hour,
            first(price ORDER BY quoted_at DESC, _inserted_timestamp DESC, price DESC) AS price
        FROM token_prices WHERE price > 0 AND isfinite(price) GROUP BY ALL)
    SELECT token_address, source_hour + to_hours(age) AS hour, price, source_hour, age > 0 AS is_imputed
    FROM (SELECT *, unnest(range(25)) AS age FROM own) WHERE hour <= (SELECT max(source_hour) FROM own)
    QUALIFY row_number() OVER (PARTITION BY token_address, hour ORDER BY age) = 1"""

FILLED_PRICES = f"FROM ({_FILLED_WITH_NATIVE_COIN}) WHERE token_address IS NOT NULL"

PUBLISHED_PRICES = f"""
    SELECT token_address, hour, price, coalesce((
        SELECT is_verified FROM asset_metadata m WHERE m.token_address IS NOT DISTINCT FROM p.token_address
        ORDER BY is_verified_modified_timestamp DESC NULLS LAST, is_verified IS true DESC LIMIT 1
    ), false) AS is_verified, is_imputed
    FROM ({_FILLED_WITH_NATIVE_COIN}) p"""

ASSETS = """
    SELECT token_address, asset_id, coalesce(is_verified, false) AS is_verified, is_verified_modified_timestamp,
        count(DISTINCT asset_id) OVER (PARTITION BY token_address) AS listings, token_name, token_symbol,
        token_decimals, last_price, last_price_hour
    FROM asset_metadata LEFT JOIN token_contracts ON contract_address = token_address
    LEFT JOIN (
        SELECT token_address, arg_max(price, hour) AS last_price, max(hour) AS last_price_hour
        FROM prices_hourly WHERE price IS NOT NULL GROUP BY ALL
    ) USING (token_address)
    WHERE token_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_address
        ORDER BY is_verified_modified_timestamp DESC NULLS LAST, is_verified IS true DESC, asset_id) = 1"""
