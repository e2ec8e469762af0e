"""Structured Streaming versions of the arrival-order jobs.

Raw exports are read as a stream of Parquet files.  Each run takes all waiting
files in one micro-batch, and every row carries its position (file name, path,
row index), so "first row per key in file order" doesn't depend on when files
were written.  Files that arrive after a run come after those it delivered.

Which ids were delivered, and each rental's newest version, is Spark's own
streaming state: one small record for each key, kept in the checkpoint.  Each
micro-batch appends what changed as one batch folder of a ``TableStore`` named
by its id.  A batch replayed after a restart starts from the same state and
finds its folder already complete, so nothing is delivered or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.constraints import failure_reasons
from spokehouse.plans.loads import typed
from spokehouse.session import scratch_path
from spokehouse.sources.raw import ROW_BITS, SRC_POS
from spokehouse.sources.store import TableStore
from spokehouse.specs import PAYMENTS, RENTALS, TableSpec

#: A row's place in file order: files by name, then by path, then rows as stored.
FILE_ORDER = ("_src_file", "_src_path", "_src_row")


def read_stream(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """The raw export as a stream, with the columns of ``FILE_ORDER``."""
    path = f"{base_dir.rstrip('/')}/{spec.name}.parquet"
    # A stream reads folders only; a pattern also matches an export that is a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern).select(
        "*", F.col("_metadata.file_name").alias("_src_file"), F.col("_metadata.file_path").alias("_src_path"),
        F.col("_metadata.row_index").alias("_src_row"))


def with_batch_position(batch: DataFrame) -> DataFrame:
    """Pack the file's rank in the batch and the row index into ``_src_pos``."""
    order = Window.orderBy("_src_file", "_src_path")
    ranks = batch.select("_src_file", "_src_path").distinct().withColumn("_ord", F.dense_rank().over(order).cast("long"))
    return (batch.join(ranks.drop("_src_file"), "_src_path")
            .withColumn(SRC_POS, F.shiftleft(F.col("_ord"), ROW_BITS) + F.col("_src_row"))
            .drop("_ord", *FILE_ORDER))


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Pass everything that waits to ``handler``, then stop."""
    (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _values(spec: TableSpec) -> Column:
    return F.struct(*[c.name for c in spec.columns]).alias("_row")


def _deliver_first(raw: DataFrame, spec: TableSpec, valid: Column, handler: Callable[[DataFrame, int], None],
                   checkpoint: str) -> None:
    """Pass the first valid row of each key to ``handler``, in the batch that brings the key's first row."""
    arrived = F.col("_arrived")
    firsts = (raw.filter(valid).withColumn("_arrived", F.current_timestamp())
              .groupBy(F.col(spec.key).alias("_key"))
              .agg(F.min_by(_values(spec), F.struct(*FILE_ORDER)).alias("_row"),
                   F.min(arrived).alias("_first"), F.max(arrived).alias("_last")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # All rows of a batch have one time of arrival, so two times mean that the key was delivered before.
        handler(typed(batch.filter(F.col("_first") == F.col("_last")).select("_row.*"), spec), batch_id)

    _run(firsts, handle, checkpoint, "update")


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


# ------------------------------------------------------------------ payments

def dedup_payments(spark: SparkSession, base_dir: str, state: TableStore, checkpoint: str) -> DataFrame:
    """Deliver each payment id once: the first row in file order; later copies are dropped."""
    def handle(new: DataFrame, batch_id: int) -> None:
        state.append(new, PAYMENTS, _batch_name(batch_id), name="payments_delivered")

    _deliver_first(read_stream(spark, base_dir, PAYMENTS), PAYMENTS, F.col("payment_id").isNotNull(), handle, checkpoint)
    return state.read(PAYMENTS, name="payments_delivered")


# ------------------------------------------------------------------ rentals

def _each_new_rental(spark: SparkSession, base_dir: str, handler: Callable[[DataFrame, int], None],
                     checkpoint: str) -> None:
    _deliver_first(read_stream(spark, base_dir, RENTALS), RENTALS, failure_reasons(RENTALS).isNull(), handler, checkpoint)


def _read(state: TableStore, name: str, schema: str) -> DataFrame:
    rows = state.read_any(name)
    return state.spark.createDataFrame([], schema) if rows is None else rows


def station_hourly_counts(spark: SparkSession, base_dir: str, state: TableStore, checkpoint: str) -> DataFrame:
    """Rentals per start station and hour; each batch appends the new counts of the hours it changes."""
    key = ["station_name", "window_start"]

    def counts() -> DataFrame:
        # Counts only grow, so an hour's largest is its newest.
        rows = _read(state, "hourly_counts", "station_name string, window_start timestamp_ntz, rentals bigint")
        return rows.groupBy(*key).agg(F.max("rentals").alias("rentals"))

    def handle(new: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("window_start")
        added = new.groupBy("station_name", hour).agg(F.count(F.lit(1)).alias("added"))
        changed = added.join(counts(), key, "left").select(
            *key, (F.col("added") + F.coalesce("rentals", F.lit(0))).alias("rentals"))
        state.append(changed, None, _batch_name(batch_id), name="hourly_counts")

    _each_new_rental(spark, base_dir, handle, checkpoint)
    return counts()


def rental_enrichment(spark: SparkSession, base_dir: str, masters: dict[str, DataFrame], state: TableStore,
                      checkpoint: str) -> DataFrame:
    """Each new rental once, with its bike type, hourly rate and station capacity."""
    bikes = masters["bikes"].select("bike_serial_number", "bike_type")
    types = masters["bike_types"].select("bike_type", "hourly_rate")
    stations = masters["stations"].select("station_name", "capacity")
    lookup = bikes.join(types, "bike_type", "left")

    def handle(new: DataFrame, batch_id: int) -> None:
        out = (new.select("rental_id", "bike_serial_number", "station_name", "start_time")
               .join(lookup, "bike_serial_number", "left").join(stations, "station_name", "left")
               .select("rental_id", "bike_serial_number", "station_name", "start_time", "bike_type",
                       "hourly_rate", "capacity"))
        state.append(out, None, _batch_name(batch_id), name="enriched_rentals")

    _each_new_rental(spark, base_dir, handle, checkpoint)
    return _read(state, "enriched_rentals", "rental_id long, bike_serial_number long, station_name string, "
                 "start_time timestamp_ntz, bike_type string, hourly_rate decimal(10,2), capacity int")


def bike_last_state(spark: SparkSession, base_dir: str, state: TableStore, checkpoint: str) -> DataFrame:
    """Per bike, its latest rental by (start_time, rental_id); a late row wins only if it is later."""
    def handle(new: DataFrame, batch_id: int) -> None:
        best = new.groupBy("bike_serial_number").agg(F.max(F.struct(
            "start_time", "rental_id", "station_name", F.col("end_time").isNull().alias("is_open"))).alias("s"))
        state.append(best, None, _batch_name(batch_id), name="bike_states")

    _each_new_rental(spark, base_dir, handle, checkpoint)
    states = _read(state, "bike_states", "bike_serial_number long, s struct<start_time:timestamp_ntz,rental_id:long,"
                   "station_name:string,is_open:boolean>")
    return states.groupBy("bike_serial_number").agg(F.max("s").alias("s")).select(
        "bike_serial_number", F.col("s.rental_id").alias("last_rental_id"), F.col("s.start_time").alias("last_start"),
        F.col("s.station_name").alias("last_station"), F.col("s.is_open").alias("is_open"))


def open_rentals(spark: SparkSession, base_dir: str, state: TableStore, checkpoint: str) -> DataFrame:
    """Rides whose newest version (last row in file order) is still open."""
    place = F.struct(*FILE_ORDER)
    newest = read_stream(spark, base_dir, RENTALS).filter(failure_reasons(RENTALS).isNull()).groupBy(
        F.col("rental_id").alias("_key")).agg(F.max_by(_values(RENTALS), place).alias("_row"), F.max(place).alias("_place"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = [F.col(f"_row.{c.name}").cast(c.dtype).alias(c.name) for c in RENTALS.columns]
        state.append(batch.select(*columns, "_place"), None, _batch_name(batch_id), name="rental_versions")

    _run(newest, handle, checkpoint, "update")
    versions = _read(state, "rental_versions", ", ".join(f"{c.name} {c.dtype}" for c in RENTALS.columns)
                     + ", _place struct<_src_file:string,_src_path:string,_src_row:long>")
    latest = versions.groupBy(F.col("rental_id").alias("_key")).agg(F.max_by(_values(RENTALS), "_place").alias("_row"))
    return latest.select("_row.*").filter(F.col("end_time").isNull()).select(
        "rental_id", "user_phone", "bike_serial_number", "station_name", "start_time")


def rentals_to_warehouse(spark: SparkSession, base_dir: str, ops: TableStore, warehouse: TableStore,
                         checkpoint: str, year: int = 2024,
                         statuses: tuple[str, ...] = ("available",), as_of=None) -> DataFrame:
    """Load arriving rentals and append their fact rows, batch by batch, restartable.

    Parents (users, bikes, stations, types, maintenance) are loaded before the
    stream starts.  Each micro-batch loads its rentals into the operational
    store (ignoring ids already loaded), then appends new dimension rows and
    the facts of just those rentals, look-alikes included.  Batches are named
    by the micro-batch, so a replayed one adds nothing.  Lifetime totals change
    with every later ride: they are joined when the facts are read.
    """
    from spokehouse.operators.keys import with_new_keys
    from spokehouse.plans import lifetime
    from spokehouse.plans.etl import refresh_warehouse
    from spokehouse.plans.facts import rental_candidates, rider_totals
    from spokehouse.plans.loads import load_table
    from spokehouse.specs import DIM_USERS, FACT_RENTALS, OPERATIONAL, WAREHOUSE

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = f"s{batch_id:012d}"
        raw = with_batch_position(batch)
        if not ops.has_batch("rentals", run_id):
            load_table(raw, RENTALS, ops, run_id)
        # Only this batch's rentals can bring new dates.
        tables = {s.name: ops.read(s) for s in OPERATIONAL} | {"rentals": ops.read_batch(RENTALS, run_id)}
        refresh_warehouse(tables, warehouse, run_id, year, statuses, as_of,
                          steps=("dim_users", "dim_bike_types", "dim_bikes", "dim_stations", "dim_time"))
        if not warehouse.has_batch("fact_rentals", run_id):
            dims = {s.name: warehouse.read(s) for s in WAREHOUSE if s.name.startswith("dim_")}
            facts = rental_candidates(ops.read_batch(RENTALS, run_id), dims, year, statuses, with_totals=False)
            warehouse.append(with_new_keys(facts, "rental_id", warehouse.read(FACT_RENTALS)), FACT_RENTALS, run_id,
                             part=year)

    _run(read_stream(spark, base_dir, RENTALS), handle, checkpoint)
    totals = rider_totals(lifetime.current(ops, RENTALS))
    riders = warehouse.read(DIM_USERS).select("user_id", "user_phone").join(
        totals, F.col("user_phone") == F.col("_tu"), "left")
    facts = warehouse.read(FACT_RENTALS).drop("source_rental_id")
    return facts.drop(*[c for c in totals.columns if c != "_tu"]).join(riders, "user_id", "left").select(*facts.columns)


# ------------------------------------------------------------------ job entry points

def _state(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    root = scratch_path(spark, label)
    return TableStore(spark, f"{root}/state"), f"{root}/checkpoint"


def stream_payment_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the payment export, delivering each payment id once."""
    state, ck = _state(spark, "stream-payments")
    return dedup_payments(spark, base_dir, state, ck)


def stream_station_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the rental export into rentals per station and hour."""
    state, ck = _state(spark, "stream-hourly")
    return station_hourly_counts(spark, base_dir, state, ck)


def stream_rental_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream new rentals enriched with bike type, hourly rate and station capacity."""
    from spokehouse.plans.inputs import accepted

    masters = accepted(spark, base_dir, ("bikes", "stations"))
    state, ck = _state(spark, "stream-enrich")
    return rental_enrichment(spark, base_dir, masters, state, ck)


def stream_bike_last_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream each bike's latest rental and whether it is still out."""
    state, ck = _state(spark, "stream-bikes")
    return bike_last_state(spark, base_dir, state, ck)


def stream_open_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the set of rides still open."""
    state, ck = _state(spark, "stream-open")
    return open_rentals(spark, base_dir, state, ck)


def stream_rentals_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parents are loaded first; rentals then stream into the fact table."""
    from spokehouse.plans.inputs import FIXED_AS_OF, raw
    from spokehouse.plans.loads import load_sources
    from spokehouse.specs import BIKE_TYPES, BIKES, MAINTENANCE, STATIONS, USERS

    root = scratch_path(spark, "stream-warehouse")
    ops, wh = TableStore(spark, f"{root}/operational"), TableStore(spark, f"{root}/warehouse")
    parents = raw(spark, base_dir, ("bike_types", "stations", "users", "bikes", "maintenance"))
    load_sources(parents, ops, "parents", specs=[BIKE_TYPES, STATIONS, USERS, BIKES, MAINTENANCE])
    return rentals_to_warehouse(spark, base_dir, ops, wh, f"{root}/checkpoint", as_of=FIXED_AS_OF)


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A

    ok = ("rental_id IS NOT NULL AND user_phone IS NOT NULL AND bike_serial_number IS NOT NULL "
          "AND station_name IS NOT NULL AND start_time IS NOT NULL AND length(rtrim(user_phone)) <= 12 "
          "AND length(rtrim(station_name)) <= 255")
    first = f"""
, first_valid AS (SELECT * FROM raw_rentals WHERE {ok}
                  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos) = 1)
"""
    return {
        "stream_payment_dedup": A + """
SELECT payment_id, rental_id, amount, date, method FROM raw_payments WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _pos) = 1""",
        "stream_station_hourly_counts": A + first + """
SELECT station_name, date_trunc('hour', start_time)::TIMESTAMP AS window_start, count(*)::BIGINT AS rentals
FROM first_valid GROUP BY ALL""",
        "stream_rental_enrichment": A + first + """
SELECT r.rental_id, r.bike_serial_number, r.station_name, r.start_time, b.bike_type, t.hourly_rate, s.capacity
FROM first_valid r LEFT JOIN acc_bikes b USING (bike_serial_number) LEFT JOIN acc_bike_types t ON t.bike_type = b.bike_type
LEFT JOIN acc_stations s ON s.station_name = r.station_name""",
        "stream_bike_last_state": A + first + """
SELECT bike_serial_number, rental_id AS last_rental_id, start_time AS last_start, station_name AS last_station,
  end_time IS NULL AS is_open
FROM first_valid QUALIFY row_number() OVER (PARTITION BY bike_serial_number ORDER BY start_time DESC, rental_id DESC) = 1""",
        "stream_open_rentals": A + f"""
, last_valid AS (SELECT * FROM raw_rentals WHERE {ok}
                 QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos DESC) = 1)
SELECT rental_id, user_phone, bike_serial_number, station_name, start_time FROM last_valid WHERE end_time IS NULL""",
    }


DUCKDB_SQL = _sql()
