import datetime as dt
import os

from compare import differences, rows

from barlytics.operators.returns import yearly_return_from_prints
from barlytics.plans.publish import  read_merged_bars
from barlytics.sources.tables import read_table
from barlytics.schema import PRINT_SCHEMA
from barlytics.streaming import watch
from barlytics.streaming.prints import bar_stream, close_open_bars, dedupe_print_stream, yearly_return_stream


def test_print_dedupe_stream_emits_replays_once(spark, data_root, scratch):
    prints = read_table(spark, os.path.join(data_root, "sf0.001"), "ticks")
    landing = os.path.join(scratch, "prints")
    prints.write.parquet(os.path.join(landing, "a"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    dedupe_print_stream(spark, os.path.join(landing, "*"), out, ck).awaitTermination()
    # The whole feed is replayed later; nothing new may be emitted.
    prints.write.parquet(os.path.join(landing, "b"))
    dedupe_print_stream(spark, os.path.join(landing, "*"), out, ck).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.count() == prints.select("tick_id").distinct().count()


def test_yearly_returns_resume_with_prints_in_any_order(spark, data_root, scratch):
    prints = read_table(spark, os.path.join(data_root, "sf0.001"), "ticks")
    landing, out = os.path.join(scratch, "prints"), os.path.join(scratch, "yearly")
    for k, part in enumerate(prints.randomSplit([0.5, 0.5], seed=5)):
        part.write.parquet(f"{landing}/{k}")
        yearly_return_stream(spark, f"{landing}/*", out, f"{scratch}/checkpoint").awaitTermination()
    assert not differences(rows(spark.read.parquet(out).toPandas()), rows(yearly_return_from_prints(prints).toPandas()))


def test_every_print_is_in_a_bar_or_set_aside(spark, scratch):
    # Made-up prints, one file per batch in order of arrival; the job stops after two files and resumes.
    times = [("10:05", "10:05"), ("10:10", "11:05"), ("11:00", "11:00"), ("11:59", "12:10"), ("10:20", "12:11"), ("15:00", "15:00"), ("19:00", "19:00")]
    times.sort(key=lambda t: t[1])
    day, source, run = dt.date(2024, 1, 2), os.path.join(scratch, "prints"), os.path.join(scratch, "run")

    def at(clock):
        return dt.datetime.combine(day, dt.time.fromisoformat(clock))

    for k, (traded, received) in enumerate(times):
        row = (k, "AAA", at(traded), 10.0 + k, 1, None, [], at(received))
        spark.createDataFrame([row], PRINT_SCHEMA).coalesce(1).write.parquet(f"{source}/{k}")
        if k in (1, len(times) - 1):
            queries = bar_stream(spark, f"{source}/*", run, f"{run}/checkpoint", max_files_per_trigger=1)
            for query in queries:
                query.awaitTermination()
    emitted = spark.read.parquet(f"{run}/bars")
    closed = close_open_bars(spark, spark.read.schema(PRINT_SCHEMA).parquet(f"{source}/*"), queries[0], run).join(emitted, ["symbol", "ts"], "left_anti")
    counts = {r["ts"].hour: r["ticks"] for r in emitted.unionByName(closed).collect()}
    assert counts == {10: 4, 14: 1, 18: 1}
    assert [r["tick_id"] for r in spark.read.parquet(f"{run}/late").collect()] == [times.index(("10:20", "12:11"))]


def test_outages_and_bar_checks_resume_in_any_order(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    prints, bars = read_table(spark, tables, "ticks"), read_table(spark, tables, "bars")
    instruments = read_table(spark, tables, "instruments")
    # The same feeds twice: as one file, and as shuffled pieces between which the jobs stop.
    for name, pieces in (("whole", 1), ("cut", 3)):
        run = os.path.join(scratch, name)
        parts = zip(prints.randomSplit([1.0] * pieces, seed=3), bars.randomSplit([1.0] * pieces, seed=4))
        for k, (some_prints, some_bars) in enumerate(parts):
            some_prints.write.parquet(f"{run}/ticks/{k}")
            some_bars.write.parquet(f"{run}/bars/{k}")
            queries = [
                watch.receipt_stream(spark, f"{run}/ticks/*", run, f"{run}/ck/a", max_files_per_trigger=2),
                *watch.bar_check_streams(spark, f"{run}/bars/*", f"{run}/ticks/*", instruments, f"{run}/check", f"{run}/ck/b", max_files_per_trigger=2),
            ]
            for query in queries:
                query.awaitTermination()
    whole, cut = (os.path.join(scratch, name) for name in ("whole", "cut"))
    outages = watch.read_outages(spark, whole)
    assert outages.count() > 0 and not differences(rows(watch.read_outages(spark, cut).toPandas()), rows(outages.toPandas()))
    checked = watch.read_checked_bars(spark, f"{whole}/check")
    assert checked.where("prints > 0").count() > 0
    assert not differences(rows(watch.read_checked_bars(spark, f"{cut}/check").toPandas()), rows(checked.toPandas()))
