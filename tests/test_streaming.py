"""Streaming jobs: restarts add nothing, late data updates its day, streams equal batches."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshelf.plans import autoload as autoload_job
from lakeshelf.plans import declared, json_orders, multi_hop, order_counts, orders
from lakeshelf.schemas import CUSTOMERS, ORDERS
from lakeshelf.session import create_work_database
from lakeshelf.sources import tables
from lakeshelf.streaming.runner import drain_and_stop, run_until_done
from tests.helpers import line, scratch

DAY = 86400
T0 = 1641027308  # 2022-01-01 09:08:28 UTC

# Made-up orders: a repeat, NULL ids and quantities, an unknown customer, a padded id, a late order.
WAVE1 = [("1", T0, "C1", 2, 10, [line("B01", 2, 10)]), ("1", T0, "C1", 2, 10, [line("B01", 2, 10)]),
         ("2", T0 + 100, "C2", 0, 0, []), (None, T0 + 200, "C1", 3, 9, [line("B02", 3, 9)]),
         ("3", T0 + DAY, "C9", 1, 1, None), ("4", T0 + DAY, "C1 ", 5, 5, [line("B03", 5, 5)]),
         ("5", None, "C2", 1, 2, [line(None, 1, 2)]), ("6", T0 + 2 * DAY, "C3", None, 3, [None])]
WAVE2 = [("7", T0 + 3600, "C1", 4, 8, [line("B01", 4, 8)]), ("8", T0 + 5 * DAY, "C2", 1, 1, [line("B04", 1, 1)])]
# Made-up customer export: one profile cut off, one with a JSON null and a key in other case.
CUSTOMER_ROWS = [("C1", "a@x.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"China"}}', None),
                 ("C2", None, '{"First_Name":"Bo","last_name":null,"address":{"country":"Peru"}}', "2024-01-01"),
                 ("C3", "c@y.org", '{"first_name":"Cy","last_name":"Mo","address":{"coun', None)]


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_wave(spark, rows, folder):
    spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("append").parquet(folder)


def test_sort_on_unaggregated_stream_is_refused(spark):
    folder = f"{scratch()}/orders"
    write_wave(spark, WAVE1, folder)
    stream = orders.sorted_by_quantity(spark.readStream.schema(ORDERS).parquet(folder))
    with pytest.raises(AnalysisException, match="(?i)sort"):
        stream.writeStream.format("memory").queryName("sorted_orders").outputMode("append").start()
    batch = orders.sorted_by_quantity(spark.createDataFrame(WAVE1, ORDERS)).collect()
    qs = [r.quantity for r in batch]
    assert qs[0] is None and qs[1:] == sorted(qs[1:])


def test_multi_hop_waves_late_data_and_restart(spark):
    work = scratch()
    folder = f"{work}/orders-raw"
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    pipeline = multi_hop.MultiHop.create(spark, work)
    write_wave(spark, WAVE1, folder)
    first = bag(pipeline.refresh(folder, customers))
    write_wave(spark, WAVE2, folder)
    second = bag(pipeline.refresh(folder, customers))
    again = bag(pipeline.refresh(folder, customers))
    all_orders = spark.createDataFrame(WAVE1 + WAVE2, ORDERS)
    expected = bag(multi_hop.daily_books(multi_hop.enrich_orders(all_orders, customers)))
    assert second == expected and again == expected
    day1 = [r for r in second if r[0] == "C1" and r[3].day == 1]
    assert day1[0][4] == 2 + 2 + 3 + 4  # the late order (wave 2) added to its own day
    assert first != second
    bronze = spark.table(pipeline.bronze)
    assert bronze.count() == len(WAVE1) + len(WAVE2)
    assert bronze.where(F.col("source_file").endswith(".parquet")).count() == bronze.count()
    assert not [q for q in spark.streams.active]


def test_declared_pipeline_counts_dropped_rows(spark):
    work = scratch()
    folder = f"{work}/orders-raw"
    cust_dir = f"{work}/customers-json"
    spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS).write.json(cust_dir)
    pipeline = declared.DeclaredPipeline.create(spark, work)
    write_wave(spark, WAVE1 + WAVE2, folder)
    gold = pipeline.refresh(folder, cust_dir, "China")
    cleaned = pipeline.cleaned_rows()
    assert cleaned.count() == len(WAVE1 + WAVE2) - 1
    # Orders 3 (unknown C9), 4 ('C1 ' matches no customer) and 6 (cut-off profile) have no country.
    assert cleaned.where(F.col("country").isNull()).count() == 3
    dropped = spark.read.parquet(f"{work}/expectations").agg(F.sum("dropped")).first()[0]
    assert dropped == 1
    assert bag(gold) == bag(declared.daily_books_for_country(cleaned, "China"))
    assert tables.table_comment(spark, pipeline.table("orders_cleaned")) == declared.CLEANED_COMMENT


def test_order_counts_available_now_reads_only_new_rows(spark):
    work = scratch()
    db = create_work_database(spark, work)
    tables.create_table_as(spark.createDataFrame(WAVE1, ORDERS), f"{db}.orders")
    ckpt = f"{work}/ckpt"
    def run():
        run_until_done(order_counts.start_order_counts(spark, f"{db}.orders", f"{db}.counts", ckpt, None))
    run()
    first = bag(order_counts.read_counts(spark, f"{db}.counts"))
    assert first == bag(orders.order_counts(spark.createDataFrame(WAVE1, ORDERS)))
    run()
    assert bag(order_counts.read_counts(spark, f"{db}.counts")) == first
    tables.insert_append(spark.createDataFrame(WAVE2, ORDERS), f"{db}.orders")
    run()
    assert bag(order_counts.read_counts(spark, f"{db}.counts")) == bag(
        orders.order_counts(spark.createDataFrame(WAVE1 + WAVE2, ORDERS)))


def test_nested_append_reaches_a_running_stream(spark):
    work = scratch()
    db = create_work_database(spark, work)
    tables.create_table_as(spark.createDataFrame(WAVE1, ORDERS), f"{db}.orders")
    query = order_counts.start_order_counts(spark, f"{db}.orders", f"{db}.counts", f"{work}/ckpt", "1 second")
    try:
        query.processAllAvailable()
        new_rows = spark.createDataFrame(
            [("9", T0, "C7", 1, 1, [("B01", 1, 1)])],
            "order_id string, order_timestamp bigint, customer_id string, quantity bigint, total bigint, "
            "books array<struct<col1:string,col2:bigint,col3:bigint>>")
        json_orders.append_nested_orders(spark, f"{db}.orders", new_rows)
        query.processAllAvailable()
    finally:
        drain_and_stop(query)
    spark.catalog.refreshTable(f"{db}.orders")
    assert spark.table(f"{db}.orders").where("order_id = '9'").first().books[0].book_id == "B01"
    assert bag(order_counts.read_counts(spark, f"{db}.counts")) == bag(orders.order_counts(spark.table(f"{db}.orders")))


def test_json_ingest_quarantines_and_resumes(spark):
    work = scratch()
    folder = f"{work}/json"
    os.makedirs(folder)
    files = {"00000.json": '{"order_id":"1","quantity":2}\n\n{"order_id":"2","quantity":"2"}\n',
             "00001.json": '{"order_id":"3","books":[{"book_id":"B1","quantity":1,"subtotal":4}]}\n{"order_id":',
             "00002.json": '{"order_id":"1","quantity":2}\n'}
    for name in ("00000.json", "00001.json"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(files[name])
    out, quarantine, ckpt = f"{work}/orders", f"{work}/quarantine", f"{work}/ckpt"
    json_orders.ingest_json_orders(spark, folder, out, quarantine, ckpt)
    with open(f"{folder}/00002.json", "w") as f:
        f.write(files["00002.json"])
    json_orders.ingest_json_orders(spark, folder, out, quarantine, ckpt)
    json_orders.ingest_json_orders(spark, folder, out, quarantine, ckpt)
    good = spark.read.parquet(out)
    assert bag(good.select("file_name", "line_no", "order_id", "quantity")) == [
        ("00000.json", 1, "1", 2), ("00001.json", 1, "3", None), ("00002.json", 1, "1", 2)]
    assert bag(spark.read.parquet(quarantine).select("file_name", "line_no", "line")) == [
        ("00000.json", 2, ""), ("00000.json", 3, '{"order_id":"2","quantity":"2"}'), ("00001.json", 2, '{"order_id":')]


def test_autoload_history_and_rerun(spark):
    work = scratch()
    folder = f"{work}/orders-raw"
    db = create_work_database(spark, work)
    write_wave(spark, WAVE1, folder)
    first = autoload_job.autoload(spark, folder, f"{db}.updates", f"{work}/state")
    assert sum(n for _, n, _ in first) == len(WAVE1)
    assert autoload_job.autoload(spark, folder, f"{db}.updates", f"{work}/state") == []
    write_wave(spark, WAVE2, folder)
    third = autoload_job.autoload(spark, folder, f"{db}.updates", f"{work}/state")
    assert sum(n for _, n, _ in third) == len(WAVE2)
    assert spark.table(f"{db}.updates").count() == len(WAVE1 + WAVE2)
    history = autoload_job.load_history(spark, f"{work}/state")
    assert history.agg(F.sum("rows_added")).first()[0] == len(WAVE1 + WAVE2)


def test_batch_writer_publishes_each_batch_once(spark):
    from lakeshelf.session import FileSystem
    from lakeshelf.streaming.runner import append_each_batch_once

    db = create_work_database(spark, scratch())
    spark.sql(f"CREATE TABLE {db}.t (k BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)")
    markers = f"{scratch()}/markers"
    write = append_each_batch_once(spark, f"{db}.t", lambda df, _: df, markers)
    rows = spark.range(3).toDF("k")
    write(rows, 0)
    write(rows, 0)
    write(rows, 1)
    FileSystem(spark, markers).delete_created(f"{markers}/{0:020d}")
    write(rows, 0)  # a replay whose marker was never written replaces its own partition
    spark.catalog.refreshTable(f"{db}.t")
    assert bag(spark.table(f"{db}.t").groupBy("batch_id").count()) == [(0, 3), (1, 3)]


def test_gold_state_partitions_are_chosen_for_a_new_checkpoint(spark):
    work = scratch()
    folder = f"{work}/orders-raw"
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    pipeline = multi_hop.MultiHop.create(spark, work)
    write_wave(spark, WAVE1, folder)
    pipeline.run_bronze(folder)
    pipeline.run_silver(customers)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    pipeline.run_gold(state_partitions=3, rocksdb_state=True)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == provider
    assert sorted(os.listdir(f"{work}/checkpoints/gold/state/0")) == ["0", "1", "2", "_metadata"]
    write_wave(spark, WAVE2, folder)
    pipeline.run_bronze(folder)
    pipeline.run_silver(customers)
    pipeline.run_gold(state_partitions=5, rocksdb_state=True)
    spark.catalog.refreshTable(pipeline.gold)
    all_orders = spark.createDataFrame(WAVE1 + WAVE2, ORDERS)
    assert bag(spark.table(pipeline.gold)) == bag(multi_hop.daily_books(multi_hop.enrich_orders(all_orders, customers)))


@pytest.mark.parametrize("first_run", [{}, {"state_partitions": 2}])
def test_gold_sums_are_stored_unless_the_checkpoint_began_with_state(spark, first_run):
    work = scratch()
    folder = f"{work}/orders-raw"
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    pipeline = multi_hop.MultiHop.create(spark, work)
    for wave, options in ((WAVE1, first_run), (WAVE2, {})):
        write_wave(spark, wave, folder)
        pipeline.run_bronze(folder)
        pipeline.run_silver(customers)
        pipeline.run_gold(**options)
    assert os.path.exists(f"{work}/checkpoints/gold/state") == bool(first_run)
    spark.catalog.refreshTable(pipeline.gold)
    all_orders = spark.createDataFrame(WAVE1 + WAVE2, ORDERS)
    assert bag(spark.table(pipeline.gold)) == bag(multi_hop.daily_books(multi_hop.enrich_orders(all_orders, customers)))
    if not first_run:
        new_rows = multi_hop.enrich_orders(spark.createDataFrame(WAVE2, ORDERS), customers)
        stored = spark.table(pipeline.daily_sums).where("batch_id = 1").drop("batch_id")
        assert bag(stored) == bag(multi_hop.daily_books(new_rows))


def test_per_batch_join_runs_with_adaptive_execution(spark):
    from lakeshelf.streaming.runner import append_each_batch_once

    work = scratch()
    folder = f"{work}/orders-raw"
    write_wave(spark, WAVE1, folder)
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    db = create_work_database(spark, work)
    spark.sql(f"CREATE TABLE {db}.silver ({multi_hop.SILVER_DDL}) USING parquet PARTITIONED BY (batch_id)")
    plans = []

    def transform(batch, _):
        rows = multi_hop.enrich_orders(batch, customers)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    writer = append_each_batch_once(spark, f"{db}.silver", transform, f"{work}/markers")
    query = (spark.readStream.schema(ORDERS).parquet(folder).writeStream
             .option("checkpointLocation", f"{work}/ckpt").foreachBatch(writer).trigger(availableNow=True).start())
    run_until_done(query)
    assert plans and all(p.startswith("AdaptiveSparkPlan") for p in plans)
    spark.catalog.refreshTable(f"{db}.silver")
    assert bag(spark.table(f"{db}.silver").drop("batch_id")) == bag(
        multi_hop.enrich_orders(spark.createDataFrame(WAVE1, ORDERS), customers))
