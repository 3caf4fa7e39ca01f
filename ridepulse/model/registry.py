"""Saved churn models: each fit is saved to a new folder and committed in a log.

Loading takes the newest committed model, so a training run stopped before its
commit never becomes visible, and an earlier model is never overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ridepulse.sources import fs


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def versions(self) -> list[dict]:
        names = [n for n in fs.list_names(self.spark, self.log_dir) if n.endswith(".json")]
        return [fs.read_json(self.spark, f"{self.log_dir}/{n}") for n in names]

    def _newest(self) -> dict | None:
        names = [n for n in fs.list_names(self.spark, self.log_dir) if n.endswith(".json")]
        return fs.read_json(self.spark, f"{self.log_dir}/{max(names)}") if names else None

    def latest_path(self) -> str | None:
        best = self._newest()
        return None if best is None else f"{self.root}/{best['path']}"

    def save(self, model: PipelineModel, info: dict | None = None) -> str:
        """Save ``model`` to a new folder and commit it as the newest version."""
        newest = self._newest()
        version = 1 + (newest["version"] if newest else 0)
        rel = f"models/{version:06d}-{uuid.uuid4().hex}"
        model.save(f"{self.root}/{rel}")
        record = {
            "version": version,
            "path": rel,
            "saved_at": datetime.now(timezone.utc).isoformat(),
            "info": info or {},
        }
        fs.create_exclusive(self.spark, f"{self.log_dir}/{version:06d}.json", record)
        return f"{self.root}/{rel}"

    def load(self) -> PipelineModel:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no model committed in {self.root}")
        return PipelineModel.load(path)
