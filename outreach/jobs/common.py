"""Shared pieces of the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from outreach.plans.chain import Chain
from outreach.rules import DEFAULT, Settings
from outreach.session import materialize, shared_dir
from outreach.sources.tables import Inputs


def chain(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
          staged: bool = True) -> Chain:
    """The chain over the inputs in ``data_dir``.

    With ``staged``, the small intermediates that several steps share (new buyers, target
    list) are written once to the shared folder when first used, instead of being recomputed
    inside every plan that needs them.
    """
    return Chain(Inputs.load(spark, data_dir), settings, materialize if staged else None)


def output_dir(spark: SparkSession) -> str:
    """Where the jobs write their outputs: ``<spark.checkpoint.dir>/outreach/outputs``."""
    return os.path.join(shared_dir(spark), "outreach", "outputs")
