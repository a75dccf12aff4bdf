"""Game identity resolution: ids the sources show to be one game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prizelake.functions.text import normalize_key
from prizelake.operators.graph import connected_components
from prizelake.plans.silver import silver_games_job, silver_genres_job
from prizelake.sources.responses import field, json_kind, parsed
from prizelake.sources.tables import read_table

_CONNECTOR = 9_223_372_036_854_775_807  # names never win a component


def game_identity(silver_games: DataFrame, silver_genres: DataFrame, lookups: DataFrame) -> DataFrame:
    """Nodes: game ids of silver games and genres, lookup requests and the
    GameId found in 200 lookup bodies.  Edges: ids sharing a normalized name
    (through one connector node per name, so a popular name costs one edge
    per id, never all pairs), and a request whose body names another id."""
    names = (silver_games.select("GameId", "GameName").unionByName(silver_genres.select("GameId", "GameName"))
             .where(F.col("GameId").isNotNull())
             .select(F.col("GameId").cast("bigint").alias("id"),
                     normalize_key("GameName", unescape_entities=True).alias("name"))
             .distinct())
    body_id = field(parsed(F.col("body")), "GameId", "bigint")
    answers = (lookups.where((F.col("status") == 200) & json_kind(parsed(F.col("body"))).startswith("OBJECT"))
                      .select(F.col("request").alias("id"), body_id.alias("body_id")))
    game_nodes = (names.select("id")
                  .unionByName(lookups.select(F.col("request").alias("id")))
                  .unionByName(answers.where(F.col("body_id").isNotNull()).select(F.col("body_id").alias("id")))
                  .where(F.col("id").isNotNull()).distinct())
    name_nodes = names.select("name").distinct()
    nodes = (game_nodes.select(F.concat(F.lit("g:"), F.col("id").cast("string")).alias("node"), F.col("id").alias("label"))
             .unionByName(name_nodes.select(F.concat(F.lit("n:"), F.col("name")).alias("node"),
                                            F.lit(_CONNECTOR).cast("bigint").alias("label"))))
    edges = (names.select(F.concat(F.lit("g:"), F.col("id").cast("string")).alias("src"),
                          F.concat(F.lit("n:"), F.col("name")).alias("dst"))
             .unionByName(answers.where(F.col("body_id").isNotNull() & (F.col("body_id") != F.col("id")))
                          .select(F.concat(F.lit("g:"), F.col("id").cast("string")).alias("src"),
                                  F.concat(F.lit("g:"), F.col("body_id").cast("string")).alias("dst"))))
    comps = connected_components(nodes, edges).where(F.col("node").startswith("g:"))
    ids = comps.select(F.substring("node", 3, 40).cast("bigint").alias("GameId"),
                       F.col("component").alias("canonical_id"))
    sizes = ids.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("component_size"))
    return ids.join(sizes, "canonical_id").select("GameId", "canonical_id", "component_size")


def game_identity_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical id and component size for every game id the sources mention."""
    return game_identity(silver_games_job(spark, source_dir), silver_genres_job(spark, source_dir),
                         read_table(spark, source_dir, "lookup_responses"))
