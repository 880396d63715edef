"""Weekly demand as a stream: repeats count once, and closed weeks are forgotten."""

import datetime as dt
import tempfile
from collections import defaultdict

from dermaspark.plans import jobs
from dermaspark.sources.tables import Inputs
from dermaspark.streaming.common import stream_location
from dermaspark.streaming.demand import streaming_weekly_demand

API = "request_id bigint, skin_type string, concerns array<string>, ingredients array<string>, submitted_at timestamp"
FORM = "request_id bigint, skin_type string, concerns string, ingredients string, submitted_at timestamp"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)  # 1 January 2024 is a Monday


def arrive(spark, folder, step, api, forms):
    spark.createDataFrame(api, API).coalesce(1).write.parquet(f"{folder}/requests-{step}.parquet")
    spark.createDataFrame(forms, FORM).coalesce(1).write.parquet(f"{folder}/form_requests-{step}.parquet")


def counts(spark, folder):
    return {(r.week.day, r.kind, r.term): r.requests for r in streaming_weekly_demand(spark, folder).collect()}


def test_repeats_count_once_and_closed_weeks_are_forgotten(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = (1, "dry", ["Acne", " acne ", None], None, at(1))
    arrive(spark, folder, 1, [first, first, (2, None, [], ["Zinc"], at(7, 23))], [(1, "", "acne,, Redness", None, at(2))])
    want = {(1, "concern", "acne"): 2, (1, "concern", "redness"): 1, (1, "ingredient", "zinc"): 1}
    assert counts(spark, folder) == want
    arrive(spark, folder, 2, [first, (3, "dry", ["acne"], [], at(8))], [(4, "dry", None, "zinc", at(9))])
    want |= {(8, "concern", "acne"): 1, (8, "ingredient", "zinc"): 1}
    assert counts(spark, folder) == want == counts(spark, folder)
    # More than a week after the end of the first week, which is final now.
    arrive(spark, folder, 3, [(5, "dry", ["acne"], [], at(16))], [(6, "dry", "acne", "", at(17))])
    arrive(spark, folder, 4, [first], [])
    want |= {(15, "concern", "acne"): 2}
    assert counts(spark, folder) == want
    arrive(spark, folder, 5, [first], [(1, "", "acne,, Redness", None, at(2))])
    assert counts(spark, folder) == want
    state = spark.read.format("statestore").load(f"{stream_location(spark, folder, 'weekly_demand-1')}/checkpoint")
    assert sorted(r.request_id for r in state.select("key.request_id").collect()) == [3, 4, 5, 6]


def test_counts_equal_those_of_the_whole_tables(spark, data_dir):
    for name in ("odd", "sf0.01"):
        folder, want = f"{data_dir}/{name}", defaultdict(set)
        inputs = Inputs(spark, folder)
        sent = {("api", r.request_id): r.submitted_at for r in inputs.requests().collect()}
        sent |= {("form", r.request_id): r.submitted_at for r in inputs.form_requests().collect()}
        for r in jobs.normalize_requests(spark, folder).collect():
            day = dt.datetime.fromtimestamp(sent[r.channel, r.request_id].timestamp(), dt.timezone.utc).date()
            for kind, terms in (("concern", r.concerns), ("ingredient", r.ingredients)):
                for term in terms:
                    want[day - dt.timedelta(day.weekday()), kind, term].add((r.channel, r.request_id))
        got = {tuple(r)[:3]: r.requests for r in streaming_weekly_demand(spark, folder).collect()}
        assert got == {key: len(ids) for key, ids in want.items()}
