"""Conforming regional raw tables to canonical entity schemas.

``conform`` is a pure projection: one row out per row in, no filter, no
join, no shuffle.  It compiles an entity's column map for one region into a
single ``select`` of native expressions, so Catalyst prunes the raw columns
it does not need and the whole projection runs in one code-generated stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confluo.functions.common import typed_null
from confluo.functions.text import normalize_emails
from confluo.operators.entities import ENTITIES, REGION_CURRENCY, Entity, Rule

SOURCE_NAME = "postgres"


class UnknownEntityError(KeyError):
    """No canonical projection exists for the requested table."""


class UnknownRegionError(KeyError):
    """The entity has no column map for the requested region."""


def entity_spec(entity: str | Entity) -> Entity:
    if isinstance(entity, Entity):
        return entity
    try:
        return ENTITIES[entity]
    except KeyError:
        raise UnknownEntityError(entity) from None


def tag_lineage(df: DataFrame, region: str, source: str = SOURCE_NAME) -> DataFrame:
    """Add the constant lineage columns ``_region`` and ``_source``."""
    return df.withColumns({"_region": F.lit(region), "_source": F.lit(source)})


def _column_for(spec: Entity, region: str, name: str, rules: dict, present: set[str]) -> Column:
    if name in rules:
        rule = rules[name]
        if rule is None:
            return F.lit(None)
        if isinstance(rule, str):
            return F.col(rule)
        return rule.build()
    if name == "currency" and spec.has_money:
        return F.lit(REGION_CURRENCY[region])
    if name in present:
        return F.col(name)
    if name == "_region":
        return F.lit(region)
    if name == "_source":
        return F.lit(SOURCE_NAME)
    return F.lit(None)


def conform_columns(df: DataFrame, entity: str | Entity, region: str, only=None) -> list[Column]:
    """The canonical column expressions of ``entity`` for ``region``'s raw ``df``.

    A value that does not fit its canonical type becomes NULL.
    ``only`` restricts them to the named canonical columns, in schema order.
    """
    spec = entity_spec(entity)
    if region not in spec.regions:
        raise UnknownRegionError(f"{spec.name} has no column map for region {region!r}")
    rules = spec.regions[region]
    present = set(df.columns)
    wanted = None if only is None else set(only)
    return [
        _column_for(spec, region, name, rules, present).try_cast(dtype).alias(name)
        for name, dtype in spec.columns
        if wanted is None or name in wanted
    ]


def source_columns(entity: str | Entity, region: str, names, present) -> list[str]:
    """Raw columns of ``region`` that the canonical columns ``names`` are computed from."""
    spec = entity_spec(entity)
    rules = spec.regions[region]
    out = []
    for name in names:
        rule = rules.get(name, name)
        if isinstance(rule, Rule):
            out.extend(rule.sources)
        elif isinstance(rule, str):
            out.append(rule)
    return [c for c in dict.fromkeys(out) if c in present]


def conform(df: DataFrame, entity: str | Entity, region: str, *, keep=(), only=None) -> DataFrame:
    """Project a raw regional table onto the canonical schema of ``entity``.

    ``keep`` names raw columns (such as ``load_date``) carried along after
    the canonical ones, for version handling downstream; ``only`` limits the
    output to some canonical columns.
    """
    cols = conform_columns(df, entity, region, only)
    return df.select(*cols, *[F.col(k) for k in keep])


def conform_or_pass(df: DataFrame, entity: str, region: str, *, passthrough: bool = False) -> DataFrame:
    """``conform``; with ``passthrough`` an unknown entity is returned unchanged."""
    try:
        spec = entity_spec(entity)
    except UnknownEntityError:
        if passthrough:
            return df
        raise
    return conform(df, spec, region)


def combine_regions(frames: dict[str, DataFrame] | list[DataFrame]) -> DataFrame:
    """Union already conformed regional frames by column name.

    Each region is conformed before the union, so raw type conflicts between
    regions never meet; keys are ``(_region, id)`` afterwards.
    """
    items = list(frames.values()) if isinstance(frames, dict) else list(frames)
    return reduce(lambda a, b: a.unionByName(b), items)


def filter_valid_customers(df: DataFrame, *, id_col: str = "cust_id", email_col: str = "email") -> DataFrame:
    """Keep rows that have an id and a valid e-mail address, adding ``email_clean``."""
    clean = normalize_emails(F.col(email_col))
    return df.withColumn("email_clean", clean).where(F.col(id_col).isNotNull() & clean.isNotNull())


__all__ = [
    "SOURCE_NAME",
    "UnknownEntityError",
    "UnknownRegionError",
    "combine_regions",
    "conform",
    "conform_columns",
    "conform_or_pass",
    "entity_spec",
    "filter_valid_customers",
    "tag_lineage",
    "typed_null",
]
