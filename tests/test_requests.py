"""Request jobs: outcomes, restarts and the split-cap setting."""

import glob
import os
import threading
import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flatspark.plans import generation


def test_generation_goes_on_without_the_request_at_fault(spark, sf001, tmp_out, monkeypatch):
    whole = generation.generate_round_trip(spark, sf001, f"{tmp_out}/all").collect()
    bad, original = min(r.request_id for r in whole), generation.write_generated

    def failing(records, out):
        if not records.where(F.col("request_id") == bad).isEmpty():
            raise OSError("made up for the test")
        original(records, out)

    monkeypatch.setattr(generation, "write_generated", failing)
    rest = generation.generate_round_trip(spark, sf001, f"{tmp_out}/rest").collect()
    assert sorted(rest) == sorted(r for r in whole if r.request_id != bad)
