"""Payments against rentals: takings, refunds, reconciliation and top spenders.

Payments are aggregated per rental first (combined map-side), so a rental
with many instalments or a rider with many rentals never gathers raw
payment rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import month_start
from spokehouse.operators.ordered import running
from spokehouse.plans.inputs import accepted
from spokehouse.sources.store import stage

MONEY_SUM = "decimal(20,2)"


def _zero():
    return F.lit(0).cast(MONEY_SUM)


def _per_rental(payments: DataFrame) -> DataFrame:
    return payments.groupBy("rental_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("paid"), F.count(F.lit(1)).alias("payments"))


def payment_reconciliation(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rental with a price or a payment: price, paid, count, difference and a status."""
    per = _per_rental(payments)
    r = rentals.select("rental_id", F.col("total_price").alias("price"))
    j = r.join(per, "rental_id", "left").filter(F.col("price").isNotNull() | F.col("payments").isNotNull())
    paid = F.coalesce(F.col("paid"), _zero())
    status = (F.when(F.col("price").isNull(), F.lit("unpriced"))
              .when(paid == F.col("price"), F.lit("match"))
              .when(paid < F.col("price"), F.lit("under"))
              .otherwise(F.lit("over")))
    return j.select(
        "rental_id", "price", paid.alias("paid"), F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
        (paid - F.col("price")).cast("decimal(21,2)").alias("difference"), status.alias("status"))


def unpaid_rentals(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed rentals with a positive price and no accepted payment."""
    closed = rentals.filter(F.col("end_time").isNotNull() & (F.col("total_price") > 0))
    paid = payments.select("rental_id")
    return closed.join(paid, "rental_id", "left_anti").select(
        "rental_id", "user_phone", "station_name", "end_time", "total_price")


def duplicate_payment_candidates(payments: DataFrame) -> DataFrame:
    """Several positive payments of one amount for one rental: possible double charges."""
    return (payments.filter(F.col("amount") > 0).groupBy("rental_id", "amount")
            .agg(F.count(F.lit(1)).alias("payments"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .filter(F.col("payments") >= 2))


def revenue_by_month(payments: DataFrame) -> DataFrame:
    """Per calendar month of payment: payments, gross takings, refunds and net."""
    a = F.col("amount")
    return payments.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(a > 0, a)), _zero()).cast(MONEY_SUM).alias("gross"),
        F.coalesce(F.sum(F.when(a < 0, a)), _zero()).cast(MONEY_SUM).alias("refunds"),
        F.sum(a).cast(MONEY_SUM).alias("net"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "payments", "gross", "refunds", "net")


def revenue_by_station_quarter(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Net payments and paid rentals per start station and quarter of the rental's start."""
    per = _per_rental(payments)
    r = rentals.select("rental_id", "station_name", F.year("start_time").alias("year"),
                       F.quarter("start_time").alias("quarter"))
    return per.join(r, "rental_id").groupBy("year", "quarter", "station_name").agg(
        F.sum("paid").cast(MONEY_SUM).alias("net"), F.count(F.lit(1)).alias("paid_rentals"),
    ).select(F.col("year").cast("int"), F.col("quarter").cast("int"), "station_name", "net", "paid_rentals")


def top_users_by_spend(rentals: DataFrame, payments: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` riders by net payments (ties: smaller phone first), ranked from 1.

    ``orderBy().limit()`` keeps a top-k per partition and merges them, so no
    task sorts all riders.
    """
    per = _per_rental(payments).join(rentals.select("rental_id", "user_phone"), "rental_id")
    spend = per.groupBy("user_phone").agg(F.sum("paid").cast(MONEY_SUM).alias("net_paid"))
    best = spend.orderBy(F.col("net_paid").desc(), F.col("user_phone").asc()).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("net_paid").desc(), F.col("user_phone").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "user_phone", "net_paid")


def tariff_price_audit(rentals: DataFrame, bikes: DataFrame, bike_types: DataFrame) -> DataFrame:
    """Per bike type: rides, charged prices, the hourly tariff applied to exact ride time, and the mean gap.

    A ride's tariff is the type's hourly rate times exact elapsed hours,
    rounded half away from zero to cents, in exact decimal arithmetic.
    """
    from spokehouse.functions import elapsed_seconds

    rides = rentals.filter(F.col("end_time").isNotNull() & F.col("total_price").isNotNull()
                           & (F.col("end_time") >= F.col("start_time")))
    typed = bikes.select("bike_serial_number", "bike_type").join(
        bike_types.select("bike_type", "hourly_rate"), "bike_type")
    j = rides.join(typed, "bike_serial_number")
    tariff = F.round(F.col("hourly_rate") * elapsed_seconds("start_time", "end_time") / F.lit(3600), 2)
    j = j.withColumn("_tariff", tariff.cast("decimal(20,2)"))
    return j.groupBy("bike_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("total_price").cast(MONEY_SUM).alias("charged"),
        F.sum("_tariff").cast(MONEY_SUM).alias("tariff"),
        F.avg((F.col("total_price") - F.col("_tariff")).cast("double")).alias("mean_difference"),
    )


def rider_monthly_statement(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rider and month with a charge or payment: both balances, and what was charged, paid and refunded.

    A rental is charged in the month it starts; a payment counts in its own
    month.  A positive balance is owed by the rider.
    """
    none = F.lit(None).cast("decimal(10,2)")
    charges = rentals.filter(F.col("total_price").isNotNull()).select(
        "user_phone", month_start("start_time").alias("month"), F.col("total_price").alias("price"), none.alias("amount"))
    paid = payments.join(rentals.select("rental_id", "user_phone"), "rental_id").select(
        "user_phone", month_start("date").alias("month"), none.alias("price"), "amount")
    a = F.col("amount")
    total = lambda values: F.coalesce(F.sum(values), _zero()).cast(MONEY_SUM)
    months = charges.unionByName(paid).groupBy("user_phone", "month").agg(
        total(F.col("price")).alias("charged"), total(F.when(a > 0, a)).alias("paid"),
        total(F.when(a < 0, -a)).alias("refunded"))
    # One row per month is left, so a rider's window is short however much they ride.
    so_far = Window.partitionBy("user_phone").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = F.col("charged") - F.col("paid") + F.col("refunded")
    closing = F.sum(owed).over(so_far)
    return months.select("user_phone", "month", (closing - owed).cast(MONEY_SUM).alias("opening_balance"), "charged",
                         "paid", "refunded", closing.cast(MONEY_SUM).alias("closing_balance"))


def bike_lifetime_margin(bikes: DataFrame, rentals: DataFrame, payments: DataFrame, maintenance: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """Per bike: takings less maintenance cost, ranked within its type from the worst.

    Equal margins share a rank.  Ranks come from a running count over the
    distinct margins of each type, so a common type is no single task.
    """
    ridden = rentals.join(_per_rental(payments), "rental_id", "left").groupBy("bike_serial_number").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("takings"))
    repaired = maintenance.groupBy("bike_serial_number").agg(F.count(F.lit(1)).alias("jobs"),
                                                             F.sum("cost").alias("maintenance_cost"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    money = lambda name: F.coalesce(F.col(name), _zero()).cast(MONEY_SUM).alias(name)
    each = bikes.select("bike_serial_number", "bike_type").join(ridden, "bike_serial_number", "left").join(
        repaired, "bike_serial_number", "left").select(
        "bike_serial_number", "bike_type", count("rentals"), money("takings"), count("jobs"), money("maintenance_cost"))
    each = each.withColumn("margin", (F.col("takings") - F.col("maintenance_cost")).cast("decimal(21,2)"))
    each = stage(each, "bike-margins")
    margins = each.groupBy("bike_type", "margin").agg(F.count(F.lit(1)).alias("_bikes"))
    worse = running(margins, ["bike_type"], ["margin"], "_bikes", "sum", out="_worse", partitions=partitions)
    return each.join(worse.drop("_bikes"), ["bike_type", "margin"]).select(
        *each.columns, (F.col("_worse") + 1).cast("long").alias("rank_in_type"))


# ------------------------------------------------------------ job entry points

def _acc(spark, base_dir):
    return accepted(spark, base_dir, ("rentals", "payments"))


def payment_reconciliation_job(spark, base_dir):
    """Each rental's price against what was paid, with a status."""
    a = _acc(spark, base_dir)
    return payment_reconciliation(a["rentals"], a["payments"])


def unpaid_rentals_job(spark, base_dir):
    """Closed, priced rentals without any accepted payment."""
    a = _acc(spark, base_dir)
    return unpaid_rentals(a["rentals"], a["payments"])


def duplicate_payment_candidates_job(spark, base_dir):
    """Possible double charges among the accepted payments."""
    return duplicate_payment_candidates(_acc(spark, base_dir)["payments"])


def revenue_by_month_job(spark, base_dir):
    """Monthly gross, refunds and net over the accepted payments."""
    return revenue_by_month(_acc(spark, base_dir)["payments"])


def revenue_by_station_quarter_job(spark, base_dir):
    """Net payments per station and quarter over accepted payments and rentals."""
    a = _acc(spark, base_dir)
    return revenue_by_station_quarter(a["rentals"], a["payments"])


def tariff_price_audit_job(spark, base_dir):
    """Charged prices against the hourly tariff per bike type."""
    a = accepted(spark, base_dir, ("rentals",))
    return tariff_price_audit(a["rentals"], a["bikes"], a["bike_types"])


def top_users_by_spend_job(spark, base_dir):
    """The 100 riders who paid the most, net of refunds."""
    a = _acc(spark, base_dir)
    return top_users_by_spend(a["rentals"], a["payments"])


def rider_monthly_statement_job(spark, base_dir):
    """Each rider's account by month, with the balance carried forward."""
    a = _acc(spark, base_dir)
    return rider_monthly_statement(a["rentals"], a["payments"])


def bike_lifetime_margin_job(spark, base_dir):
    """Each bike's takings against its repairs, to decide which bikes to retire."""
    a = accepted(spark, base_dir, ("rentals", "payments", "maintenance"))
    return bike_lifetime_margin(a["bikes"], a["rentals"], a["payments"], a["maintenance"])


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A

    per = ", per AS (SELECT rental_id, sum(amount) AS paid, count(*) AS payments FROM acc_payments GROUP BY 1)\n"
    q = {}
    q["payment_reconciliation"] = A + per + """
SELECT r.rental_id, r.total_price AS price, coalesce(p.paid, 0)::DECIMAL(20,2) AS paid,
  coalesce(p.payments, 0)::BIGINT AS payments, (coalesce(p.paid, 0) - r.total_price)::DECIMAL(21,2) AS difference,
  CASE WHEN r.total_price IS NULL THEN 'unpriced' WHEN coalesce(p.paid, 0) = r.total_price THEN 'match'
       WHEN coalesce(p.paid, 0) < r.total_price THEN 'under' ELSE 'over' END AS status
FROM acc_rentals r LEFT JOIN per p USING (rental_id) WHERE r.total_price IS NOT NULL OR p.payments IS NOT NULL"""
    q["unpaid_rentals"] = A + """
SELECT rental_id, user_phone, station_name, end_time, total_price FROM acc_rentals
WHERE end_time IS NOT NULL AND total_price > 0 AND rental_id NOT IN (SELECT rental_id FROM acc_payments)"""
    q["duplicate_payment_candidates"] = A + """
SELECT rental_id, amount, count(*)::BIGINT AS payments, min(date) AS first_date, max(date) AS last_date
FROM acc_payments WHERE amount > 0 GROUP BY ALL HAVING count(*) >= 2"""
    q["revenue_by_month"] = A + """
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*)::BIGINT AS payments,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(20,2) AS gross,
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(20,2) AS refunds,
  sum(amount)::DECIMAL(20,2) AS net
FROM acc_payments GROUP BY ALL"""
    q["revenue_by_station_quarter"] = A + """
SELECT year(r.start_time)::INT AS year, quarter(r.start_time)::INT AS quarter, r.station_name,
  sum(p.amount)::DECIMAL(20,2) AS net, count(DISTINCT p.rental_id)::BIGINT AS paid_rentals
FROM acc_payments p JOIN acc_rentals r USING (rental_id) GROUP BY ALL"""
    q["top_users_by_spend"] = A + """
SELECT (row_number() OVER (ORDER BY net_paid DESC, user_phone))::INT AS rank, user_phone, net_paid FROM (
  SELECT r.user_phone, sum(p.amount)::DECIMAL(20,2) AS net_paid
  FROM acc_payments p JOIN acc_rentals r USING (rental_id) GROUP BY 1)
QUALIFY rank <= 100"""
    q["tariff_price_audit"] = A + """
, rides AS (
  SELECT r.total_price, b.bike_type,
    (t.hourly_rate * 100)::HUGEINT * (epoch_us(r.end_time) - epoch_us(r.start_time)) AS _cent_us
  FROM acc_rentals r JOIN acc_bikes b USING (bike_serial_number) JOIN acc_bike_types t USING (bike_type)
  WHERE r.end_time IS NOT NULL AND r.total_price IS NOT NULL AND r.end_time >= r.start_time),
t AS (SELECT *, (((_cent_us + 1800000000) // 3600000000)::DECIMAL(20,0) / 100)::DECIMAL(20,2) AS tariff FROM rides)
SELECT bike_type, count(*)::BIGINT AS rides, sum(total_price)::DECIMAL(20,2) AS charged,
  sum(tariff)::DECIMAL(20,2) AS tariff, avg((total_price - tariff)::DOUBLE) AS mean_difference
FROM t GROUP BY 1"""
    q["rider_monthly_statement"] = A + """
, e AS (
  SELECT user_phone, date_trunc('month', start_time)::DATE AS month, total_price AS price, NULL AS amount
  FROM acc_rentals WHERE total_price IS NOT NULL
  UNION ALL
  SELECT r.user_phone, date_trunc('month', p.date)::DATE, NULL, p.amount
  FROM acc_payments p JOIN acc_rentals r USING (rental_id)),
m AS (
  SELECT user_phone, month, coalesce(sum(price), 0) AS charged,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS paid,
    coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS refunded
  FROM e GROUP BY ALL),
b AS (SELECT *, sum(charged - paid + refunded) OVER (PARTITION BY user_phone ORDER BY month) AS closing FROM m)
SELECT user_phone, month, coalesce(lag(closing) OVER (PARTITION BY user_phone ORDER BY month), 0)::DECIMAL(20,2)
    AS opening_balance,
  charged::DECIMAL(20,2) AS charged, paid::DECIMAL(20,2) AS paid, refunded::DECIMAL(20,2) AS refunded,
  closing::DECIMAL(20,2) AS closing_balance
FROM b"""
    q["bike_lifetime_margin"] = A + """
, t AS (SELECT r.bike_serial_number, sum(p.amount) AS takings
        FROM acc_payments p JOIN acc_rentals r USING (rental_id) GROUP BY 1),
n AS (SELECT bike_serial_number, count(*) AS rentals FROM acc_rentals GROUP BY 1),
j AS (SELECT bike_serial_number, count(*) AS jobs, sum(cost) AS cost FROM acc_maintenance GROUP BY 1),
m AS (
  SELECT b.bike_serial_number, b.bike_type, coalesce(n.rentals, 0)::BIGINT AS rentals,
    coalesce(t.takings, 0)::DECIMAL(20,2) AS takings, coalesce(j.jobs, 0)::BIGINT AS jobs,
    coalesce(j.cost, 0)::DECIMAL(20,2) AS maintenance_cost
  FROM acc_bikes b LEFT JOIN n USING (bike_serial_number) LEFT JOIN t USING (bike_serial_number)
  LEFT JOIN j USING (bike_serial_number))
SELECT *, (takings - maintenance_cost)::DECIMAL(21,2) AS margin,
  rank() OVER (PARTITION BY bike_type ORDER BY takings - maintenance_cost)::BIGINT AS rank_in_type
FROM m"""
    return q


DUCKDB_SQL = _sql()
