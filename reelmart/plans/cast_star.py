"""Trusted credits as a star: who played what in which film."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.ordering import assign_ids
from reelmart.plans.credits import trusted_credits
from reelmart.plans.published import job_path
from reelmart.sinks.parquet import write_parquet
from reelmart.sinks.releases import release

#: Per dimension, its id and the credits columns whose combinations are its members.
DIMENSIONS = {
    "film_dim": ("FilmId", ["id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero",
                            "notaMedia", "numeroVotos"]),
    "artist_dim": ("ArtistId", ["nomeArtista", "generoArtista", "anoNascimento", "anoFalecimento", "profissao",
                                "titulosMaisConhecidos"]),
}


def member_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a member's columns, which tells a null from a missing part of the text."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def found_by(members: DataFrame, key: str, columns: Sequence[str]) -> dict[str, Column]:
    """What a credits row finds its member by, as named columns.

    Every row has its member, so a hash that only one member has is enough to tell it, and
    the long texts stay out of the join. If any two members share a hash, it is the columns themselves.
    """
    hashed = members.select(member_hash(columns).alias("_hash"))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    return {f"_{key}": member_hash(columns)} if shared.isEmpty() else {c: F.col(c) for c in columns}


def cast_fact(credits: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``credits`` with the ids of their members in the ``dimensions`` in place of the members' columns."""
    found = {name: found_by(dimensions[name], key, columns) for name, (key, columns) in DIMENSIONS.items()}
    fact = credits.select("personagem", *[c.alias(n) for by in found.values() for n, c in by.items()])
    for name, (key, _) in DIMENSIONS.items():
        members = dimensions[name].select(key, *[c.alias(n) for n, c in found[name].items()])
        same = reduce(lambda a, b: a & b, [fact[n].eqNullSafe(members[n]) for n in found[name]])
        fact = fact.join(members, same, "left").select(*[fact[c] for c in fact.columns if c not in found[name]], members[key])
    return fact.select("FilmId", "ArtistId", "personagem")


def publish_cast_star(spark: SparkSession, credits: DataFrame, root: str) -> dict[str, str]:
    """Replace both dimensions, then the fact joined to them as published; returns the paths.

    Ids are dense from 0 in ascending order of the members' columns, nulls first. Nulls
    are equal to each other, so every credits row finds its members.
    """
    paths = {name: posixpath.join(root, name) for name in [*DIMENSIONS, "cast_fact"]}
    credits = credits.checkpoint()
    for name, (key, columns) in DIMENSIONS.items():
        write_parquet(assign_ids(credits.select(*columns).distinct(), columns, key).select(key, *columns), paths[name])
    write_parquet(cast_fact(credits, {name: spark.read.parquet(paths[name]) for name in DIMENSIONS}), paths["cast_fact"])
    return paths


def credits_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish trusted credits as a cast fact with a film and an artist dimension; returns the fact."""
    with release(spark, job_path(spark, tables_dir, "credits_star")) as folder:
        paths = publish_cast_star(spark, trusted_credits(spark, tables_dir), folder)
    return spark.read.parquet(paths["cast_fact"])
