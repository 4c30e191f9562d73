"""Streaming queries over a data folder: the transaction file is consumed as a
stream to its end, and the maintained result is returned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from walletlens.plans.run import WalletShareRun
from walletlens.session import require_checkpoint_dir
from walletlens.sources.files import new_version_token
