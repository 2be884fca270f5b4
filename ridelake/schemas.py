"""Declared schemas (DDL) of the landed inputs and of the clean tables.

Inputs are always read with these schemas, never inferred, so a release with a
missing or retyped column fails at read time instead of deep inside a job.
"""

USAGE_RAW = (
    "dia_transporte string, nombre_empresa string, linea string, amba string, "
    "tipo_transporte string, jurisdiccion string, provincia string, municipio string, "
    "cantidad bigint, dato_preliminar string, source_file string, published_at timestamp_ntz"
)

MUNICIPIO_ENTRY = (
    "struct<id string, nombre string, provincia_id string, provincia_nombre string, "
    "centroide_lat double, centroide_lon double>"
)

GAZETTEER_PAGES = (
    "inicio bigint, total bigint, cantidad bigint, fetched_at timestamp_ntz, "
    f"municipios array<{MUNICIPIO_ENTRY}>"
)

DAILY = (
    "struct<time array<string>, temperature_2m_max array<double>, "
    "temperature_2m_min array<double>, precipitation_sum array<double>, "
    "windspeed_10m_max array<double>>"
)

WEATHER_BODY = (
    "struct<latitude double, longitude double, generationtime_ms double, "
    f"timezone string, daily {DAILY}>"
)

WEATHER_RESPONSES = (
    "request_id bigint, provincia string, municipio string, lat double, lon double, "
    "start_date string, end_date string, timezone string, fetched_at timestamp_ntz, "
    f"status int, error string, body {WEATHER_BODY}"
)

WEATHER_ARCHIVE = (
    "record_id bigint, lat double, lon double, timezone string, fecha string, temperature_2m_max double, "
    "temperature_2m_min double, precipitation_sum double, windspeed_10m_max double, loaded_at timestamp_ntz"
)

HOLIDAYS = ("fecha string, tipo string, nombre string")

CAPITALS = ("provincia string, capital string, lat double, lon double")

FALLBACK_PLACES = ("provincia string, municipio string")

LOOKUP_REQUESTS = (
    "request_id bigint, provincia string, municipio string, fecha string, "
    "timezone string, requested_at timestamp_ntz"
)

TABLES = {
    "usage_raw": USAGE_RAW,
    "gazetteer_pages": GAZETTEER_PAGES,
    "weather_responses": WEATHER_RESPONSES,
    "weather_archive": WEATHER_ARCHIVE,
    "holidays": HOLIDAYS,
    "capitals": CAPITALS,
    "fallback_places": FALLBACK_PLACES,
    "lookup_requests": LOOKUP_REQUESTS,
}

# Clean tables.
USAGE = (
    "fecha date, empresa string, linea string, tipo_transporte string, "
    "provincia string, municipio string, cantidad bigint"
)

WEATHER = (
    "request_id bigint, provincia string, municipio string, lat double, lon double, "
    "fecha date, tmax double, tmin double, precip double, viento double"
)

MEASURES = ["tmax", "tmin", "precip", "viento"]

# The usage key: one day, line and place as an operator reports it.
USAGE_KEY = ["dia_transporte", "nombre_empresa", "linea", "tipo_transporte", "provincia", "municipio"]
