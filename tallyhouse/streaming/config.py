"""Load a streaming job's source, sink and location service settings from a TOML file.

String values may reference environment variables as `${NAME}`, which keeps secrets out of the file.
"""

from __future__ import annotations

import os
import pkgutil
import re
import tomllib
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.operators.lookups import Resolver
from tallyhouse.runtime import get_shared_folder
from tallyhouse.streaming.runner import RunMode, StreamConfig
from tallyhouse.streaming.sinks import DatabaseSink, FolderSink, KafkaSink
from tallyhouse.streaming.sources import Broker, FileSource, KafkaSource

SOURCES = {"files": FileSource, "kafka": KafkaSource}
SINKS = {"folder": FolderSink, "database": DatabaseSink, "kafka": KafkaSink}


class StreamSettings(NamedTuple):
    """A streaming job's configuration and optional location resolver."""

    config: StreamConfig
    locate: Resolver | None


def load_settings(spark: SparkSession, path: str | Path) -> StreamSettings:
    """Load settings from a TOML file. Checkpoints default to the session's shared directory."""
    settings = _expand(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    config = StreamConfig(
        source=_build_connector(SOURCES, settings["source"]),
        sink=_build_connector(SINKS, settings["sink"]),
        checkpoints=settings.get("checkpoints")
        or f"{get_shared_folder(spark)}/{Path(path).stem}",
        mode=RunMode(settings.get("mode", RunMode.LIVE)),
        interval=timedelta(seconds=settings.get("interval_seconds", 10)),
    )
    resolver_name = settings.get("location_service")
    return StreamSettings(
        config, pkgutil.resolve_name(resolver_name) if resolver_name else None
    )


def _build_connector(registry: Mapping[str, type], section: Mapping[str, Any]) -> Any:
    options = dict(section)
    kind = options.pop("kind", None)
    if kind not in registry:
        raise ValueError(f"kind must be one of {', '.join(registry)}, not {kind!r}")
    if "broker" in options:
        options["broker"] = Broker(**options["broker"])
    return registry[kind](**options)


def _expand(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
