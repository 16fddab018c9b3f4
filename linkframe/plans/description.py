"""Job configurations, defined in Python or loaded from a TOML file."""

from __future__ import annotations

import hashlib
import inspect
import json
import pkgutil
import re
import sys
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from functools import partial
from pathlib import Path
from types import BuiltinFunctionType, CodeType, FunctionType
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from linkframe.errors import JobError
from linkframe.functions.comparisons import WithinEdits
from linkframe.operators.rules import Rule
from linkframe.operators.standardize import check_rules

DEFAULT_CAP = 1_000_000

# Code from these packages is fingerprinted by name. All other code is fingerprinted by its implementation.
_STABLE_PACKAGES = {*sys.stdlib_module_names, "numpy", "pandas", "pyarrow", "pyspark"}


@dataclass(frozen=True)
class Job:
    """Configuration of a linkage job. Checks that do not depend on the source run at construction.

    ``source`` is a SQL query over catalog tables, or a DataFrame. ``key`` lists the columns that identify a record;
    if empty, each row is a separate record. ``cap`` is the maximum bucket size for generating candidate pairs, and
    ``threshold`` is the minimum match score. ``null_keys`` sets whether to ``fail`` on rows with a null in the key or
    ``quarantine`` them. ``repeated_keys`` sets whether to ``fail`` on duplicate keys or ``pool`` the rows' values into
    one record.
    """

    source: str | DataFrame
    rules: Sequence[Rule]
    key: Sequence[str] = ()
    cap: int = DEFAULT_CAP
    threshold: int | None = None
    null_keys: str = "fail"
    repeated_keys: str = "fail"

    def __post_init__(self) -> None:
        check_rules(self.rules)
        if isinstance(self.key, str) or len(set(self.key)) < len(self.key):
            raise JobError(
                f"The key must be a list of different column names, not {self.key!r}."
            )
        if not isinstance(self.cap, int) or self.cap < 1:
            raise JobError(
                f"The cap must be a whole number from 1 up, not {self.cap!r}."
            )
        if not all(
            isinstance(score, int)
            for score in (self.threshold or 0, *(rule.weight for rule in self.rules))
        ):
            raise JobError("Weights and the threshold must be whole numbers.")
        if self.null_keys not in ("fail", "quarantine"):
            raise JobError(
                f"null_keys must be 'fail' or 'quarantine', not {self.null_keys!r}."
            )
        if self.repeated_keys not in ("fail", "pool"):
            raise JobError(
                f"repeated_keys must be 'fail' or 'pool', not {self.repeated_keys!r}."
            )

    @property
    def pools_rows(self) -> bool:
        """Whether source rows with the same key are merged into one record."""
        return self.repeated_keys == "pool"

    def outline(self) -> str:
        """Hash the settings that stored results depend on. Table data may change, so only schemas are included."""
        return _fingerprint_settings(
            [self.key, self.cap, self.threshold, self.rules], tables_by_schema=True
        )

    def fingerprint(self) -> str:
        """Hash the entire job configuration."""
        return _fingerprint_settings(self, tables_by_schema=False)


@dataclass(frozen=True)
class Source:
    """Configuration of one ``MasterJob`` source. Fields shared with ``Job`` have the same meaning.

    ``columns`` maps the column names used by the rules to the source's column names. ``lacks`` lists the rule columns
    that are missing from the source.
    """

    source: str | DataFrame
    key: Sequence[str] = ()
    columns: Mapping[str, str] | None = None
    lacks: Sequence[str] = ()
    null_keys: str = "fail"
    repeated_keys: str = "fail"


@dataclass(frozen=True)
class MasterJob:
    """Configuration for linking named sources with shared rules. ``cap`` limits bucket size across all sources."""

    sources: Mapping[str, Source]
    rules: Sequence[Rule]
    threshold: int
    cap: int = DEFAULT_CAP

    def __post_init__(self) -> None:
        check_rules(self.rules)
        if not self.sources or self.threshold is None:
            raise JobError("A master index needs a threshold and at least one source.")
        for name, source in self.sources.items():
            if not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise JobError(
                    f"A source's name must be a lower-case word, not {name!r}."
                )
            if unused_cols := {*(source.columns or ()), *source.lacks} - {
                rule.column for rule in self.rules
            }:
                raise JobError(
                    f"The source {name!r} names columns that no rule reads: {', '.join(sorted(unused_cols))}."
                )
            self.of_source(name)

    def of_source(self, name: str) -> Job:
        """Build a single-source job, with the rules mapped to that source's column names."""
        source = self.sources[name]
        applicable_rules = (
            rule for rule in self.rules if rule.column not in source.lacks
        )
        rules = [
            replace(rule, column=(source.columns or {}).get(rule.column, rule.column))
            for rule in applicable_rules
        ]
        return Job(
            source.source,
            rules,
            source.key,
            self.cap,
            self.threshold,
            source.null_keys,
            source.repeated_keys,
        )


def load_job(path: str | Path) -> Job:
    """Load a job from a TOML file whose keys are the fields of ``Job``, with one ``[[rules]]`` table per rule.

    Specify a custom standardizer or comparison as ``package.module:function``; loading the job imports that module.
    ``max_edits = n`` in a rule is shorthand for a Levenshtein distance comparison.
    """
    return _construct(Job, _read_settings(path))


def load_master_job(path: str | Path) -> MasterJob:
    """Load a ``MasterJob`` as in ``load_job``, with a ``[sources.<name>]`` table for each ``Source``."""
    settings = _read_settings(path)
    if not isinstance(settings.get("sources"), dict):
        raise JobError("Describe each source in a table [sources.<name>].")
    sources = {
        name: _construct(Source, source) for name, source in settings["sources"].items()
    }
    return _construct(MasterJob, {**settings, "sources": sources})


def _read_settings(path: str | Path) -> dict[str, Any]:
    try:
        settings = tomllib.loads(Path(path).read_text("utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise JobError(f"Cannot read the job description {path}: {error}") from error
    return {
        **settings,
        "rules": [_parse_rule(**rule) for rule in settings.get("rules", [])],
    }


def _parse_rule(max_edits: int | None = None, **settings: Any) -> Rule:
    if ":" in settings.get("standardizer", ""):
        settings["standardizer"] = _import_object(
            "standardizer", settings["standardizer"]
        )
    if "comparison" in settings and max_edits is not None:
        raise JobError("A rule takes either a comparison or max_edits.")
    if "comparison" in settings:
        settings["comparison"] = _import_object("comparison", settings["comparison"])
    elif max_edits:
        settings["comparison"] = WithinEdits(max_edits)
    return _construct(Rule, settings)


def _import_object(setting_name: str, import_path: str) -> Any:
    try:
        return pkgutil.resolve_name(import_path)
    except (ImportError, AttributeError, ValueError) as error:
        raise JobError(f"Unknown {setting_name} {import_path!r}: {error}") from error


def _construct(config_class: type, settings: dict[str, Any]) -> Any:
    try:
        return config_class(**settings)
    except TypeError as error:
        raise JobError(f"Unknown or missing setting: {error}") from error


def _fingerprint_settings(settings: Any, tables_by_schema: bool) -> str:
    """Hash the settings for change detection. If any value cannot be serialized, the hash differs on every call.

    A function's hash covers its code, its defaults, and the closure values, globals and helpers it references.
    """
    visited: dict[Any, int] = {}

    def to_serializable(value: Any) -> Any:
        if value is None or isinstance(value, (bool, int, float, str, bytes, range)):
            return repr(value)
        if isinstance(value, (list, tuple)):
            return [to_serializable(element) for element in value]
        if isinstance(value, (set, frozenset)):
            return {
                "set": sorted(json.dumps(to_serializable(element)) for element in value)
            }
        if isinstance(value, DataFrame) and tables_by_schema:
            return value.schema.json()
        if inspect.isfunction(value):
            if value in visited:
                return visited[value]
            visited[value] = len(visited)
        return {type(value).__qualname__: to_serializable(_get_object_state(value))}

    return hashlib.sha256(json.dumps(to_serializable(settings)).encode()).hexdigest()


def _get_object_state(obj: Any) -> Any:
    """Return the state used to fingerprint an object, or a random value if the object is unsupported."""
    if isinstance(obj, dict):
        return list(obj.items())
    if isinstance(obj, re.Pattern):
        return [obj.pattern, obj.flags]
    if isinstance(obj, partial):
        return [obj.func, obj.args, obj.keywords]
    if inspect.ismodule(obj) and _is_stable_module(obj.__name__):
        return obj.__name__
    if inspect.iscode(obj):
        return [obj.co_code, obj.co_names, obj.co_consts]
    if is_dataclass(obj) and not inspect.isclass(obj):
        methods = (
            inspect.getmembers(type(obj), inspect.isfunction) if callable(obj) else []
        )
        custom_methods = [
            method
            for name, method in methods
            if name == "__call__" or not name.startswith("__")
        ]
        return [*custom_methods, *(getattr(obj, field.name) for field in fields(obj))]
    if inspect.isfunction(obj) and not _is_stable_module(
        obj.__globals__.get("__name__")
    ):
        names = _collect_code_names(obj.__code__)
        dependencies = [
            obj.__globals__[name] for name in names if name in obj.__globals__
        ]
        dependencies += [cell.cell_contents for cell in obj.__closure__ or ()]
        return [
            obj.__code__,
            obj.__defaults__,
            obj.__kwdefaults__,
            [_get_referenced_state(value, names) for value in dependencies],
        ]
    if callable(obj) and hasattr(obj, "__wrapped__"):
        return [obj.__wrapped__, str(getattr(obj, "returnType", None))]
    if isinstance(obj, (FunctionType, BuiltinFunctionType, type)) and _is_stable_module(
        obj.__module__
    ):
        return [obj.__module__, obj.__qualname__]
    return uuid4().hex


def _get_referenced_state(value: Any, names: list[str]) -> Any:
    """Return the named attributes of a module outside ``_STABLE_PACKAGES``, or any other value unchanged."""
    if inspect.ismodule(value) and not _is_stable_module(value.__name__):
        return [vars(value).get(name) for name in names]
    return value


def _collect_code_names(code: CodeType) -> list[str]:
    return [
        *code.co_names,
        *(
            name
            for nested_code in filter(inspect.iscode, code.co_consts)
            for name in _collect_code_names(nested_code)
        ),
    ]


def _is_stable_module(module_name: str | None) -> bool:
    return (module_name or "").partition(".")[0] in _STABLE_PACKAGES
