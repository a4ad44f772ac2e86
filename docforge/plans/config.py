"""Loading of exports and environments from a JSON configuration.

A configuration has ``jobs``, which define what to build, and ``environments``, which define where to read
and write. An environment may contain ``${NAME}`` placeholders, resolved from the supplied variables or else
the process environment. Credentials, whether in options or embedded in a URL, must use placeholders.
"""

import json
import os
import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from importlib import resources
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from docforge.errors import ConfigError
from docforge.functions.numbers import OverflowPolicy
from docforge.operators.batching import BatchLimits
from docforge.operators.hierarchy import Hierarchy, Level
from docforge.plans.export import Export
from docforge.plans.shapes import (
    FlatShape,
    HierarchyShape,
    NestedShape,
    ViewMapping,
    Shape,
)
from docforge.sinks.connector import SearchConnector
from docforge.sinks.documents import Writer
from docforge.sinks.search import SearchService
from docforge.sources.connection import Connection
from docforge.sources.views import Source, SqlStep
from docforge.storage import ControlFileStore

# Locations with this prefix are files shipped in the package's conf folder.
BUNDLED_PREFIX = "bundled:/"
BUNDLED_EXPORTS = f"{BUNDLED_PREFIX}exports.json"

VARIABLE = re.compile(r"\$\{(\w+)\}")
_SECRET = r"(?:pass|password|passwd|pwd|passphrase|secret|token|(?:secret|private|access|account|api)[._-]?key)"
CREDENTIAL_NAME = re.compile(rf"{_SECRET}$|\.account\.key\.", re.IGNORECASE)
# Matches credentials in a URL: the value of a secret parameter, or the password in user:password@host.
EMBEDDED_CREDENTIAL = re.compile(
    rf"[?&;:][\w.]*{_SECRET}=([^&;]+)|//[^/:@;?]+:([^/@;?]+)@", re.IGNORECASE
)


@dataclass(frozen=True)
class Environment:
    """Source and sink settings for one deployment.

    Attributes:
        target_location: The folder that holds one target per export.
        writer_options: Extra options merged into every export's writer options.
        search: An optional search service to load after each publish.
        search_connector: A Spark connector that populates indexes in place of the built-in bulk requests.
    """

    name: str
    source: Connection
    target_location: str
    writer_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    search: SearchService | None = None
    search_connector: SearchConnector | None = None


def read_json(location: str, spark: SparkSession | None = None) -> Any:
    """Read JSON from a bundled file or from any path that Spark can read."""
    try:
        if location.startswith(BUNDLED_PREFIX):
            resource = resources.files("docforge").joinpath(
                "conf/" + location.removeprefix(BUNDLED_PREFIX)
            )
            return json.loads(resource.read_text(encoding="utf-8"))
        return json.loads(
            ControlFileStore(spark or SparkSession.active()).read_text(location)
        )
    except (OSError, ValueError, Py4JJavaError, PySparkException) as error:
        raise ConfigError(f"cannot read {location}: {_first_line(error)}") from error


def _first_line(error: Exception) -> str:
    return str(getattr(error, "java_exception", error)).partition("\n")[0]


class Config:
    """A configuration file. Relative mapping paths are resolved against its directory."""

    def __init__(self, location: str, spark: SparkSession | None = None):
        self.location, self._spark = location, spark
        self._settings = read_json(location, spark)

    def export(self, job: str) -> Export:
        with self._reading(f"job {job!r}"):
            settings = dict(self._choose("jobs", job))
            target = dict(settings.pop("target"))
            return Export(
                name=target.pop("name"),
                index=read_json(self._resolve(target.pop("mapping")), self._spark),
                write_nulls=target.pop("write_nulls", True),
                writer=Writer(limits=BatchLimits(**target.pop("batch", {})), **target),
                sources=[Source(**source) for source in settings.pop("sources")],
                steps=[SqlStep(**step) for step in settings.pop("steps", ())],
                shape=_parse_shape(**settings.pop("shape")),
                on_overflow=OverflowPolicy(settings.pop("on_overflow", "error")),
                **settings,
            )

    def environment(
        self, name: str, variables: Mapping[str, str] | None = None
    ) -> Environment:
        """Load the named environment. Only the variables it references need to be set."""
        with self._reading(f"environment {name!r}"):
            settings = _expand_variables(
                self._choose("environments", name), {**os.environ, **(variables or {})}
            )
            factories = {
                "source": Connection,
                "search": SearchService,
                "search_connector": SearchConnector,
            }
            parsed = {
                key: factory(**settings[key])
                for key, factory in factories.items()
                if key in settings
            }
            return Environment(name.lower(), **settings | parsed)

    def _choose(self, section: str, name: str) -> Mapping[str, Any]:
        entries = {key.lower(): entry for key, entry in self._settings[section].items()}
        if name.lower() not in entries:
            raise ConfigError(
                f"{name!r} is not among the {section} of {self.location}: {sorted(entries)}"
            )
        _reject_credentials(entries[name.lower()])
        return entries[name.lower()]

    def _resolve(self, location: str) -> str:
        if ":/" in location:
            return location
        return posixpath.join(posixpath.dirname(self.location), location)

    @contextmanager
    def _reading(self, label: str) -> Iterator[None]:
        try:
            yield
        except KeyError as error:
            raise ConfigError(f"{label} in {self.location} lacks {error}") from error
        except (TypeError, ValueError, AttributeError) as error:
            raise ConfigError(
                f"{label} in {self.location} is invalid: {error}"
            ) from error


def _parse_shape(kind: str, **settings: Any) -> Shape:
    match kind:
        case "nested":
            return NestedShape(
                ViewMapping(**settings.pop("parent")),
                ViewMapping(**settings.pop("child")),
                **settings,
            )
        case "hierarchy":
            levels = [Level(**level) for level in settings.pop("levels")]
            return HierarchyShape(Hierarchy(levels, settings.pop("anchor")), **settings)
        case "flat":
            return FlatShape(**settings)
    raise ValueError(f"the shape must be nested, hierarchy or flat, not {kind!r}")


def _expand_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {key: _expand_variables(item, variables) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    if missing := [name for name in VARIABLE.findall(value) if name not in variables]:
        raise ConfigError(f"no value for the variable {missing[0]}")
    return VARIABLE.sub(lambda match: variables[match[1]], value)


def _reject_credentials(value: Any) -> None:
    if isinstance(value, list):
        for item in value:
            _reject_credentials(item)
    elif isinstance(value, dict):
        for key, item in value.items():
            if CREDENTIAL_NAME.search(key) and not VARIABLE.fullmatch(str(item)):
                raise ConfigError(
                    f"{key} must be given as a ${{VARIABLE}}, not written in the configuration"
                )
            if key not in ("shape", "query", "sql"):
                _reject_credentials(item)
    elif isinstance(value, str):
        if not all(
            VARIABLE.fullmatch(match[1] or match[2])
            for match in EMBEDDED_CREDENTIAL.finditer(value)
        ):
            raise ConfigError(
                "a password inside an address must be given as a ${VARIABLE}"
            )
