"""Reproducible synthetic tables of customers, complaints, app events and calls.

Each value is a pure function of (seed, column, row number): a uniform draw is
the first 8 hex digits of md5("seed:column:row") over 2^32. Rows are produced
by ``spark.range`` in parallel, so the output is the same on every rerun and
every partitioning, and generating a billion rows needs no driver work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.operators.lookup import bounded_broadcast

# Invented given names, surnames and mail domains for synthetic customers.
GIVEN_NAMES = ("Ana", "Bruno", "Carla", "Diego", "Elena", "Fabio", "Gloria", "Hugo", "Irene", "Julio",
               "Karen", "Luis", "Marta", "Nico", "Olga", "Pablo", "Rosa", "Sergio", "Tania", "Víctor")
SURNAMES = ("Álvarez", "Benítez", "Cáceres", "Durán", "Espinoza", "Flores", "Gómez", "Huamán", "Ibáñez", "Jiménez",
            "Lozano", "Mendoza", "Núñez", "Ortiz", "Paredes", "Quispe", "Rojas", "Salazar", "Torres", "Vargas")
MAIL_DOMAINS = ("correo.test", "buzon.example", "mensajes.test", "nube.example")

# Escalation counts 0-4 and their cumulative shares (60/20/10/7/3 %).
ESCALATION_CUMULATIVE = ((0, 0.60), (1, 0.80), (2, 0.90), (3, 0.97), (4, 1.00))

DAY = 86400
TWO_YEARS = 2 * 365 * DAY


def draw(seed: int, column: str, row: Column) -> Column:
    """Uniform in [0, 1) from md5(seed:column:row)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def _drawer(seed: int, row: Column):
    def u(column: str) -> Column:
        return draw(seed, column, row)

    return u


def pick(values, u: Column) -> Column:
    """values[floor(u * len(values))]."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(epoch: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch seconds in UTC, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(epoch / DAY).cast("int"))
    sod = F.pmod(epoch, F.lit(DAY))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), _two(F.floor(sod / 3600)), F.lit(":"),
                    _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"), _two(F.pmod(sod, F.lit(60))))


def _as_of_epoch(as_of: str) -> Column:
    return F.unix_seconds(F.try_make_timestamp(
        *[F.lit(int(x)) for x in as_of[:10].split("-")], F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))


def _rows(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def _indexed(df: DataFrame, order_cols: list[str], index_col: str) -> DataFrame:
    """Contiguous 0-based index in the order of ``order_cols``, for the small table of areas."""
    return df.withColumn(index_col, (F.row_number().over(Window.orderBy(*order_cols)) - 1).cast("long"))


def customer_index(customers: DataFrame, ids_per_run: int = 20_000) -> tuple[DataFrame, Column]:
    """Distinct non-null customer ids with a contiguous index, and their count as a scalar.

    Ids are dealt by hash into runs. An id's number is the count of ids in earlier runs plus its place in
    its own, so no task sorts all ids, and the same customers have the same numbers on any cluster.
    """
    ids = customers.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    runs = max(1, ids.count() // ids_per_run)
    dealt = ids.withColumn("_run", F.pmod(F.xxhash64("id_cliente"), F.lit(runs)))
    sizes = dealt.groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_run").orderBy("id_cliente")) - 1
    idx = dealt.withColumn("_place", place).join(starts, "_run").select("id_cliente", (F.col("_start") + F.col("_place")).alias("_cidx"))
    return idx, ids.select(F.count(F.lit(1))).scalar()


def _area_pairs(areas: DataFrame) -> tuple[DataFrame, Column]:
    pairs = _indexed(areas.select("region", "departamento").distinct(), ["region", "departamento"], "_pidx")
    return bounded_broadcast(pairs), pairs.select(F.count(F.lit(1))).scalar()


def generate_customers_df(spark: SparkSession, areas: DataFrame, n: int, seed: int, as_of: str) -> DataFrame:
    regions = _indexed(areas.select("region").distinct(), ["region"], "_ridx")
    n_regions = regions.select(F.count(F.lit(1))).scalar()
    per_region = areas.select("region", "departamento").distinct()
    area_idx = _indexed(per_region, ["region", "departamento"], "_g")
    firsts = area_idx.groupBy("region").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_n"))
    i = F.col("i")
    u = _drawer(seed, i)
    base = _rows(spark, n).select(
        "i", F.floor(u("region") * n_regions).alias("_ridx"), u("departamento").alias("_ua"),
    )
    with_region = base.join(bounded_broadcast(regions), "_ridx").join(bounded_broadcast(firsts), "region")
    with_area = with_region.withColumn("_g", F.col("_first") + F.floor(F.col("_ua") * F.col("_n"))).join(
        bounded_broadcast(area_idx.select("_g", "departamento")), "_g"
    )
    given, surname = pick(GIVEN_NAMES, u("nombre")), pick(SURNAMES, u("apellido"))
    email_user = F.lower(F.translate(F.concat(given, F.lit("."), surname), "ÁÉÍÓÚáéíóúÑñ", "AEIOUaeiouNn"))
    signup_days = F.floor(u("fecha_alta") * (5 * 365 + 1)).cast("int")
    as_of_day = F.to_date(F.lit(as_of[:10]))
    return with_area.select(
        F.format_string("CLI%06d", i).alias("id_cliente"),
        F.concat_ws(" ", given, surname, pick(SURNAMES, u("apellido2"))).alias("nombre"),
        F.format_string("%08d", F.floor(u("dni") * 100_000_000).cast("long")).alias("dni"),
        F.format_string("9%08d", F.floor(u("telefono") * 100_000_000).cast("long")).alias("telefono"),
        F.concat(email_user, F.floor(u("email") * 1000).cast("string"), F.lit("@"), pick(MAIL_DOMAINS, u("dominio"))).alias("email"),
        "region", "departamento",
        pick(schemas.PLANS, u("tipo_plan")).alias("tipo_plan"),
        F.date_format(F.date_sub(as_of_day, signup_days), "yyyy-MM-dd").alias("fecha_alta"),
    )


def _escalations(u: Column) -> Column:
    expr = None
    for value, cum in ESCALATION_CUMULATIVE:
        expr = F.when(u < cum, F.lit(value)) if expr is None else expr.when(u < cum, F.lit(value))
    return expr.otherwise(F.lit(4)).cast("bigint")


def _with_customer(rows: DataFrame, seed: int, customers: DataFrame) -> DataFrame:
    idx, count = customer_index(customers)
    keyed = rows.withColumn("_cidx", F.floor(draw(seed, "id_cliente", F.col("i")) * count).cast("long"))
    return keyed.join(idx, "_cidx")


def generate_complaints_df(
    spark: SparkSession, customers: DataFrame, areas: DataFrame, n: int, seed: int, as_of: str
) -> DataFrame:
    pairs, n_pairs = _area_pairs(areas)
    i = F.col("i")
    u = _drawer(seed, i)
    rows = _with_customer(_rows(spark, n), seed, customers)
    rows = rows.withColumn("_pidx", F.floor(u("area") * n_pairs).cast("long")).join(pairs, "_pidx")
    opened = _as_of_epoch(as_of) - 1 - F.floor(u("fecha_apertura") * TWO_YEARS)
    hundredths = 100 + F.floor(u("duracion_horas") * 71901)
    esc = _escalations(u("num_reescalamientos"))
    channel = F.when(u("canal_nulo") >= 0.05, pick(schemas.CHANNELS, u("canal_ingreso")))
    return rows.select(
        F.format_string("REC%07d", i).alias("id_reclamo"), "id_cliente",
        utc_text(opened).alias("fecha_apertura"), utc_text(opened + hundredths * 36).alias("fecha_cierre"),
        pick(schemas.COMPLAINT_TYPES, u("tipo_reclamo")).alias("tipo_reclamo"),
        channel.alias("canal_ingreso"), "region", "departamento",
        pick(schemas.STATES, u("estado")).alias("estado"),
        esc.alias("num_reescalamientos"), (hundredths / 100.0).alias("duracion_horas"),
        (esc == 0).alias("resuelto_primer_contacto"), (u("reabierto_7dias") < 0.1).alias("reabierto_7dias"),
        ((10 + F.floor(u("csat_score") * 41)) / 10.0).alias("csat_score"),
    )


def generate_app_logs_df(spark: SparkSession, customers: DataFrame, n: int, seed: int, as_of: str) -> DataFrame:
    i = F.col("i")
    u = _drawer(seed, i)
    rows = _with_customer(_rows(spark, n), seed, customers)
    event = pick(schemas.EVENTS, u("evento"))
    payload = (
        F.when(event == "reporte_falla", F.to_json(F.struct(
            pick(schemas.FAULT_TYPES, u("tipo_falla")).alias("tipo_falla"),
            (F.lit(-120) + F.floor(u("intensidad_señal") * 71)).cast("int").alias("intensidad_señal"))))
        .when(event == "consulta_saldo", F.to_json(F.struct(
            (F.floor(u("saldo_disponible_pen") * 10001) / 100.0).alias("saldo_disponible_pen"))))
        .when(event == "pago_factura", F.to_json(F.struct(
            ((3000 + F.floor(u("monto_pagado_pen") * 27001)) / 100.0).alias("monto_pagado_pen"))))
        .otherwise(F.lit("{}"))
    )
    ts = _as_of_epoch(as_of) - 1 - F.floor(u("timestamp") * TWO_YEARS)
    return rows.select(
        F.format_string("LOG%08d", i).alias("id_log"), "id_cliente", utc_text(ts).alias("timestamp"),
        event.alias("evento"), payload.alias("detalle_json"), F.lit("app_movil").alias("canal"),
        pick(schemas.APP_VERSIONS, u("version_app")).alias("version_app"),
        pick(schemas.OPERATING_SYSTEMS, u("sistema_operativo")).alias("sistema_operativo"),
    )


def generate_calls_df(spark: SparkSession, customers: DataFrame, n: int, seed: int, as_of: str) -> DataFrame:
    i = F.col("i")
    u = _drawer(seed, i)
    rows = _with_customer(_rows(spark, n), seed, customers)
    ts = _as_of_epoch(as_of) - 1 - F.floor(u("fecha_llamada") * TWO_YEARS)
    return rows.select(
        F.format_string("CC%06d", i).alias("id_atencion"), "id_cliente", utc_text(ts).alias("fecha_llamada"),
        (30 + F.floor(u("tiempo_espera_seg") * 1171)).cast("bigint").alias("tiempo_espera_seg"),
        (60 + F.floor(u("tiempo_atencion_seg") * 1741)).cast("bigint").alias("tiempo_atencion_seg"),
        F.format_string("AGT%03d", (1 + F.floor(u("agente") * 200)).cast("int")).alias("agente"),
        pick(schemas.CALL_OUTCOMES, u("resultado")).alias("resultado"),
    )
