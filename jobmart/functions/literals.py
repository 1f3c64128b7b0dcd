"""Column expressions for collection literals, map lookups and reusable subexpressions."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    struct,
    transform,
    try_element_at,
)


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small dict, returning null if it is missing."""
    return try_element_at(
        collection_literal(mapping, f"map<string, {value_type}>"), key
    )


def evaluate_once(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, with each value planned and evaluated only once however often it is referenced."""
    names = [f"value_{index}" for index in range(len(values))]
    bindings = array(struct(*(value.alias(name) for value, name in zip(values, names))))
    return transform(
        bindings, lambda binding: func(*(binding[name] for name in names))
    )[0]
