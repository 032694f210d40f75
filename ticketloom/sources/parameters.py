"""Stored SQL and reports with named, typed parameters."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from string import Formatter

from pyspark.sql import DataFrame

from ticketloom.functions.times import to_utc
from ticketloom.sources.tracker import Tracker


class ParameterError(ValueError):
    """Raised when a parameter is undeclared or its value does not match the declared type."""


def _boolean(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(text)
    return text.lower() == "true"


# Parsers for string values, such as command-line arguments. Durations are given in days.
_PARSERS_BY_TYPE = {
    bool: _boolean,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(days=float(text)),
}


def bind_parameters(
    defaults: Mapping[str, object], overrides: Mapping[str, object]
) -> dict[str, object]:
    """Validate ``overrides`` and merge them with ``defaults``. Each default declares a parameter and its type."""
    undeclared = sorted(set(overrides) - set(defaults))
    if undeclared:
        raise ParameterError(
            f"undeclared parameters: {', '.join(undeclared)}; declared are: {', '.join(defaults)}"
        )
    bound_params = dict(defaults)
    for name, value in overrides.items():
        expected_type = type(defaults[name])
        error_message = (
            f"parameter {name} takes a {expected_type.__name__}, not {value!r}"
        )
        if isinstance(value, str) and expected_type in _PARSERS_BY_TYPE:
            try:
                value = _PARSERS_BY_TYPE[expected_type](value)
            except ValueError as error:
                raise ParameterError(error_message) from error
        if not isinstance(value, expected_type):
            raise ParameterError(error_message)
        bound_params[name] = value
    return {
        name: to_utc(value) if isinstance(value, datetime) else value
        for name, value in bound_params.items()
    }


@dataclass(frozen=True)
class StoredQuery:
    """A SQL template that references tracker tables in braces, such as ``{ticket}``, and parameters as ``:name``."""

    sql: str
    defaults: Mapping[str, object] = field(default_factory=dict)

    def run(
        self, tracker: Tracker, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run the query. Spark binds parameter values as literals, which prevents SQL injection."""
        bound_params = bind_parameters(self.defaults, parameters or {})
        tables = {
            name: tracker.table(name)
            for _, name, _, _ in Formatter().parse(self.sql)
            if name
        }
        return tracker.spark.sql(self.sql, args=bound_params, **tables)
