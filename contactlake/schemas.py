"""Declared schemas, closed vocabularies and default thresholds.

Raw tables are always read with these schemas rather than by inference, so
digit strings such as national ids keep their leading zeros and timestamps
arrive as the exact text that was exported.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()

CUSTOMERS_RAW = _schema(
    ("id_cliente", S), ("nombre", S), ("dni", S), ("telefono", S), ("email", S),
    ("region", S), ("departamento", S), ("tipo_plan", S), ("fecha_alta", S),
)

COMPLAINTS_RAW = _schema(
    ("id_reclamo", S), ("id_cliente", S), ("fecha_apertura", S), ("fecha_cierre", S),
    ("tipo_reclamo", S), ("canal_ingreso", S), ("region", S), ("departamento", S),
    ("estado", S), ("num_reescalamientos", L), ("duracion_horas", D),
    ("resuelto_primer_contacto", B), ("reabierto_7dias", B), ("csat_score", D),
)

APP_LOGS_RAW = _schema(
    ("id_log", S), ("id_cliente", S), ("timestamp", S), ("evento", S),
    ("detalle_json", S), ("canal", S), ("version_app", S), ("sistema_operativo", S),
)

CALLS_RAW = _schema(
    ("id_atencion", S), ("id_cliente", S), ("fecha_llamada", S),
    ("tiempo_espera_seg", L), ("tiempo_atencion_seg", L), ("agente", S), ("resultado", S),
)

REGULATOR_LINES = _schema(("file_name", S), ("line_no", L), ("raw_line", BinaryType()))

TYPE_CATALOG = _schema(("raw_spelling", S), ("canonical_type", S))

SERVICE_AREAS = _schema(("region", S), ("departamento", S))

# Whole files as delivered, one per row.
EXPORT_FILES = _schema(("file_name", S), ("source", S), ("exported_at", S), ("content", BinaryType()))

STATUS_UPDATES = _schema(
    ("id_reclamo", S), ("fecha_cambio", S), ("fecha_exportacion", S), ("estado", S), ("num_reescalamientos", L),
)

CALL_LINKS = _schema(("id_atencion", S), ("id_reclamo", S))

DEADLINES = _schema(("canonical_type", S), ("deadline_hours", L))

# Input table names, keyed by the short names used in reports.
RAW_TABLES = {
    "customers": ("customer_profiles", CUSTOMERS_RAW),
    "complaints": ("complaint_tickets", COMPLAINTS_RAW),
    "app_logs": ("app_log_events", APP_LOGS_RAW),
    "calls": ("call_center_contacts", CALLS_RAW),
}
REGULATOR_TABLE = "regulator_file_lines"
TYPE_CATALOG_TABLE = "type_catalog"
SERVICE_AREAS_TABLE = "service_areas"
EXPORT_FILES_TABLE = "export_files"
STATUS_UPDATES_TABLE = "complaint_status_updates"
CALL_LINKS_TABLE = "call_complaint_links"
DEADLINES_TABLE = "complaint_deadlines"

# The key column of each table (its first column).
KEYS = {
    "customers": "id_cliente",
    "complaints": "id_reclamo",
    "app_logs": "id_log",
    "calls": "id_atencion",
}

# Closed vocabularies of the operator's systems.
COMPLAINT_TYPES = ("facturación", "cobertura", "velocidad", "portabilidad", "equipos", "otro")
DEFAULT_COMPLAINT_TYPE = "otro"
CHANNELS = ("call_center", "app_movil", "portal_web", "redes_sociales", "tienda_fisica")
UNKNOWN_CHANNEL = "desconocido"
STATES = ("cerrado", "resuelto", "en_proceso", "escalado")
PLANS = ("prepago", "postpago_basico", "postpago_premium", "empresarial", "hogar")
EVENTS = (
    "login", "logout", "consulta_saldo", "recarga", "reporte_falla",
    "cambio_plan", "descarga_factura", "chat_soporte", "consulta_cobertura", "pago_factura",
)
CALL_OUTCOMES = ("resuelto", "escalado", "abandonado", "callback")
APP_VERSIONS = ("3.1.0", "3.2.1", "3.3.0", "4.0.0")
OPERATING_SYSTEMS = ("Android", "iOS")
FAULT_TYPES = ("sin_señal", "lentitud", "caída_llamada")

# Expected minimum rows per serving table after a daily load.
MIN_ROWS = {"complaints": 140000, "customers": 49000, "app_logs": 190000, "calls": 29000}

# Thresholds of the quality rules.
EARLIEST_OPENING = "2020-01-01 00:00:00"
DEFAULT_AS_OF = "2026-01-01 00:00:00"
MAX_DURATION_HOURS = 8760
SCORE_RANGE = (1.0, 5.0)
REFERENTIAL_WARN_MAX = 5
