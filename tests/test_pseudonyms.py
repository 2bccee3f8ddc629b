"""Copies of the feeds under pseudonyms: nobody recognisable, every figure the same."""

import glob
import hashlib
import hmac
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans.pseudonyms import PERSONAL_IDS, pseudonymised
from reelhouse.sources.feeds import Feeds

SECRET = "made up for this test"


def _pseudonym(value, secret=SECRET):
    if value is None or value == "NA" or not value.strip():
        return value
    return hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("secret", [SECRET, "long " * 30])
def test_pseudonyms_are_keyed_digests(spark, secret):
    values = ["HH1", "hh1", "HH1 ", "é漢", "NA", "", "  ", None, "HH1"]
    feed = spark.createDataFrame([(v, v) for v in values], "household_id string, other string")
    got = pseudonymised(feed, secret).collect()
    assert Counter(map(tuple, got)) == Counter((_pseudonym(v, secret), v) for v in values)
    with pytest.raises(ValueError):
        pseudonymised(feed, "")


def test_copies_give_the_same_figures_and_hold_no_original_id(spark, odd_folder, scratch_dir):
    target = f"{scratch_dir}/copy"
    rows = jobs.pseudonymised_feeds(spark, odd_folder, target=target, secret=SECRET)
    originals, copies = Feeds(spark, odd_folder), Feeds(spark, target)
    want = Counter()
    for feed in jobs.RAW_FEEDS:
        old, new = getattr(originals, feed), getattr(copies, feed)
        ids = [c for c in PERSONAL_IDS if c in old.columns]
        assert new.schema == old.schema
        assert Counter(map(tuple, new.drop(*ids).collect())) == Counter(map(tuple, old.drop(*ids).collect()))
        known = {v for r in old.select(*ids).distinct().collect() for v in r if v and v.strip() and v != "NA"}
        assert not known & {v for r in new.select(*ids).distinct().collect() for v in r}
        wanted = [c if c in old.columns else F.lit(None).alias(c) for c in ("household_id", "user_id", "device_id", "device_udid")]
        want.update((feed, r[0], r[1], *map(_pseudonym, r[2:])) for r in old.select("brandid", "daydate", *wanted).collect())
    assert Counter(map(tuple, rows.collect())) == want
    for job in (jobs.daily_active_households, jobs.monthly_churn):
        assert Counter(map(tuple, job(spark, target).collect())) == Counter(map(tuple, job(spark, odd_folder).collect()))


def test_copies_are_packed_tightly(spark, small_folder, scratch_dir):
    jobs.pseudonymised_feeds(spark, small_folder, target=f"{scratch_dir}/copy", secret=SECRET)
    files = glob.glob(f"{scratch_dir}/copy/*/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
