"""Joins of guitar players to their bands.

Input: a folder holding ``band_lines`` and ``player_lines``
(``received_at``, ``value``): JSON values sent over two sockets. Bands
decode as ``id, name, hometown, year`` and players as
``id, name, guitars, band``, strictly typed. Players join bands on
``player.band = band.id``; result columns are prefixed ``player_`` and
``band_``. Every row counts: a band sent twice matches twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions import is_blank
from rill.functions import json as JS
from rill.operators import aggregates as A
from rill.operators import joins as J
from rill.operators import records as R
from rill.plans import _sql as Q
from rill.plans._common import run_append, run_complete
from rill.sources.tables import read_table, stream_table
from rill.streaming import sinks
from rill.streaming.closing import END, EndOfInput, drain_and_close
from rill.streaming.jobs import Run

PAIR_DDL = ("player_id BIGINT, player_name STRING, player_guitars ARRAY<BIGINT>, player_band BIGINT, "
            "band_id BIGINT, band_name STRING, band_hometown STRING, band_year BIGINT")
PLAYER_DDL = "player_id BIGINT, player_name STRING, player_guitars ARRAY<BIGINT>, player_band BIGINT"
TIMED_PAIR_DDL = ("band_received_at TIMESTAMP, band_id BIGINT, band_name STRING, band_hometown STRING, band_year BIGINT, "
                  "player_received_at TIMESTAMP, player_id BIGINT, player_name STRING, player_guitars ARRAY<BIGINT>, "
                  "player_band BIGINT")

# DuckDB statements of what the jobs return, over the input tables as views.
_BANDS_SQL = f"SELECT {Q.json_columns('value', Q.BAND_FIELDS, 'band_')} FROM band_lines WHERE {Q.not_blank('value')}"
_PLAYERS_SQL = (f"SELECT {Q.json_columns('value', Q.PLAYER_FIELDS, 'player_')} FROM player_lines "
                f"WHERE {Q.not_blank('value')}")
_PLAYER_COLS = "p.player_id, p.player_name, p.player_guitars, p.player_band"
_PAIR_COLS = _PLAYER_COLS + ", b.band_id, b.band_name, b.band_hometown, b.band_year"

_BANDS_FIRST = ("band_id, band_name, band_hometown, band_year, "
                "player_id, player_name, player_guitars, player_band")

PAIRS_SQL = f"SELECT {_PAIR_COLS} FROM ({_PLAYERS_SQL}) p JOIN ({_BANDS_SQL}) b ON p.player_band = b.band_id"

PAIRS_WITHIN_SQL = f"""
SELECT b.received_at AS band_received_at, {_BANDS_FIRST.split(", player_id")[0]},
       p.received_at AS player_received_at, {_PLAYER_COLS}
FROM (SELECT received_at, {Q.json_columns('value', Q.PLAYER_FIELDS, 'player_')} FROM player_lines WHERE {Q.not_blank('value')}) p
JOIN (SELECT received_at, {Q.json_columns('value', Q.BAND_FIELDS, 'band_')} FROM band_lines WHERE {Q.not_blank('value')}) b
  ON p.player_band = b.band_id
 AND p.received_at BETWEEN b.received_at - INTERVAL 1 DAY AND b.received_at + INTERVAL 1 DAY
"""

PLAYERS_LEFT_SQL = f"SELECT {_PAIR_COLS} FROM ({_PLAYERS_SQL}) p LEFT JOIN ({_BANDS_SQL}) b ON p.player_band = b.band_id"

BANDS_RIGHT_SQL = f"SELECT {_BANDS_FIRST} FROM ({PLAYERS_LEFT_SQL})"

PLAYERS_WITH_BAND_SQL = (f"SELECT {_PLAYER_COLS} FROM ({_PLAYERS_SQL}) p "
                         f"WHERE EXISTS (SELECT 1 FROM ({_BANDS_SQL}) b WHERE b.band_id = p.player_band)")

PLAYERS_WITHOUT_BAND_SQL = (f"SELECT {_PLAYER_COLS} FROM ({_PLAYERS_SQL}) p "
                            f"WHERE NOT EXISTS (SELECT 1 FROM ({_BANDS_SQL}) b WHERE b.band_id = p.player_band)")

PLAYERS_PER_BAND_SQL = (f"SELECT player_band AS band_id, count(*) AS n_players FROM ({PLAYERS_WITH_BAND_SQL}) "
                        f"GROUP BY player_band")

BAND_PROFILES_SQL = f"""
WITH details AS (
    SELECT band_id, band_name AS name, band_hometown AS hometown, band_year AS year
    FROM (SELECT received_at, value, {Q.json_columns('value', Q.BAND_FIELDS, 'band_')}
          FROM band_lines WHERE {Q.not_blank('value')})
    WHERE band_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY band_id ORDER BY received_at DESC NULLS LAST, value DESC) = 1),
players AS ({_PLAYERS_SQL}),
members AS (SELECT player_band, count(DISTINCT player_id) AS n FROM players GROUP BY player_band),
played AS (SELECT player_band, list(DISTINCT guitar ORDER BY guitar) AS guitars
           FROM (SELECT player_band, unnest(player_guitars) AS guitar FROM players)
           WHERE guitar IS NOT NULL GROUP BY player_band)
SELECT band_id, name, hometown, year, coalesce(n, 0) AS n_players, coalesce(guitars, []) AS guitars
FROM details LEFT JOIN members ON members.player_band = band_id LEFT JOIN played ON played.player_band = band_id
"""


def decode_bands(lines: DataFrame, keep=()) -> DataFrame:
    return J.prefixed(R.decode_json_lines(lines, R.BAND_SCHEMA, line="value", keep=keep), "band")


def decode_players(lines: DataFrame, keep=()) -> DataFrame:
    return J.prefixed(R.decode_json_lines(lines, R.PLAYER_SCHEMA, line="value", keep=keep), "player")


def _pairs(players: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    return J.join_on(players, bands, "player_band", "band_id", how=how)


def band_player_join_static(spark: SparkSession, folder: str) -> DataFrame:
    """Players joined to bands as static tables."""
    players = decode_players(read_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    return _pairs(players, bands, "inner").select(*_cols(PAIR_DDL))


def player_stream_band_join(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Each arriving player enriched from the static band table; no state kept."""
    run = Run(spark, "player_stream_band_join", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    return run_append(run, _pairs(players, bands, "inner").select(*_cols(PAIR_DDL)), PAIR_DDL)


def band_player_stream_join(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Two streams joined; a pair is emitted once both rows have arrived.

    Without watermarks both sides stay in the state store for ever, so any
    later partner still matches; the state grows with both streams. Players
    without a band never match and are not kept; those of a popular band are
    spread over several tasks.
    """
    run = Run(spark, "band_player_stream_join", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines")).where("player_band IS NOT NULL")
    players, bands = J.spread(players, decode_bands(stream_table(spark, folder, "band_lines")).where("band_id IS NOT NULL"))
    pairs = players.join(bands, (players["player_band"] == bands["band_id"]) & (players["left_part"] == bands["right_part"]))
    return run_append(run, pairs.select(*_cols(PAIR_DDL)), PAIR_DDL)


def band_player_inner_stream_join_bounded(spark: SparkSession, folder: str, *, within: str = "1 day", delay: str = "7 days",
                                          run_id: str | None = None) -> DataFrame:
    """Pairs of bands and players that arrived at most ``within`` apart, whichever came first.

    A row leaves the state once its stream is ``within`` and ``delay``
    beyond it, so the state doesn't grow with the streams.
    """
    run = Run(spark, "band_player_inner_stream_join_bounded", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"), keep=["received_at"]).where("player_band IS NOT NULL")
    bands = decode_bands(stream_table(spark, folder, "band_lines"), keep=["received_at"]).where("band_id IS NOT NULL")
    joined = J.join_within(players, bands, "player_band", "band_id", left_time="player_received_at", right_time="band_received_at",
                           within=within, left_delay=delay, right_delay=delay, how="inner")
    return run_append(run, joined.select(*_cols(TIMED_PAIR_DDL)), TIMED_PAIR_DDL)


def player_band_left_outer(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Streamed players with their band, players without a band kept with nulls."""
    run = Run(spark, "player_band_left_outer", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    return run_append(run, _pairs(players, bands, "left").select(*_cols(PAIR_DDL)), PAIR_DDL)


def band_player_right_outer(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The static band table beside every streamed player, with nulls where a player has no band; no state kept."""
    run = Run(spark, "band_player_right_outer", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    ddl = ", ".join(sorted(_split_top(PAIR_DDL), key=lambda c: c.strip().startswith("player_")))
    joined = bands.join(players, bands["band_id"] == players["player_band"], "right")
    return run_append(run, joined.select(*_cols(ddl)), ddl)


def player_band_semi(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Streamed players whose band exists, once each however many bands match."""
    run = Run(spark, "player_band_semi", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    return run_append(run, _pairs(players, bands, "left_semi").select(*_cols(PLAYER_DDL)), PLAYER_DDL)


def player_band_anti(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Streamed players whose band is not in the static band table.

    A player naming no band (null id) has no match and is kept; the band
    table is read per micro-batch, so no state is kept.
    """
    run = Run(spark, "player_band_anti", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    return run_append(run, _pairs(players, bands, "left_anti").select(*_cols(PLAYER_DDL)), PLAYER_DDL)


def band_player_outer_stream_join(spark: SparkSession, folder: str, *, within: str = "1 day",
                                  delay: str = "1 hour", run_id: str | None = None) -> DataFrame:
    """Left outer join of the player stream to the band stream within a time bound.

    A band matches a player when it arrived at most ``within`` before or
    after the player. Both streams are watermarked ``delay`` behind their
    latest arrival, so a row leaves the state once no partner can still
    come; an unmatched player is emitted with null band columns at that
    point, and the last ones when the input ends. Players without a band go
    around the join; those of a popular one are spread over several tasks.
    """
    run = Run(spark, "band_player_outer_stream_join", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"), keep=["received_at"])
    bands = decode_bands(stream_table(spark, folder, "band_lines"), keep=["received_at"]).where("band_id IS NOT NULL")
    ends = EndOfInput(run, players.where("player_band IS NOT NULL"), "player_received_at", "player_band", "players-end"), \
        EndOfInput(run, bands, "band_received_at", "band_id", "bands-end")
    joined = J.join_within(ends[0].rows(), ends[1].rows(), "player_band", "band_id", left_time="player_received_at",
                           right_time="band_received_at", within=within, left_delay=delay, right_delay=delay, how="left")
    ddl = PAIR_DDL + ", player_received_at TIMESTAMP, band_received_at TIMESTAMP"
    pairs = joined.where(f"player_received_at < {END}").select(*_cols(ddl))  # the two end marks match each other
    drain_and_close(sinks.append_sink(pairs, run.output()), run.checkpoint(), *ends)
    alone = run_append(run, players.where("player_band IS NULL"), PLAYER_DDL + ", player_received_at TIMESTAMP", name="alone")
    return sinks.read_table(spark, run.output(), ddl).unionByName(alone, allowMissingColumns=True)


def players_per_band_running(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Running count of player rows per known band id."""
    run = Run(spark, "players_per_band_running", run_id)
    players = decode_players(stream_table(spark, folder, "player_lines"))
    bands = decode_bands(read_table(spark, folder, "band_lines"))
    known = _pairs(players, bands, "left_semi")
    agg = A.group_count(known, [F.col("player_band").alias("band_id")], "n_players")
    return run_complete(run, agg, "band_id BIGINT, n_players BIGINT")


def band_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every band with its latest details, its number of players and the guitars they play.

    Players and guitars are made distinct per band before they are gathered,
    so a very popular band is spread over many tasks.
    """
    lines = decode_bands(read_table(spark, folder, "band_lines"), keep=["received_at", "value"])
    latest = F.max_by(F.struct("band_name", "band_hometown", "band_year"), F.struct("band_received_at", "band_value"))
    bands = lines.where("band_id IS NOT NULL").groupBy("band_id").agg(latest.alias("latest"))
    players = decode_players(read_table(spark, folder, "player_lines")).withColumnRenamed("player_band", "band_id")
    members = (players.where("player_id IS NOT NULL").select("band_id", "player_id").distinct()
               .groupBy("band_id").agg(F.count("*").alias("n_players")))
    played = (players.select("band_id", F.explode("player_guitars").alias("guitar")).distinct()
              .groupBy("band_id").agg(F.sort_array(F.collect_list("guitar")).alias("guitars")))
    return bands.join(members, "band_id", "left").join(played, "band_id", "left").select(
        "band_id", F.col("latest.band_name").alias("name"), F.col("latest.band_hometown").alias("hometown"),
        F.col("latest.band_year").alias("year"), F.coalesce("n_players", F.lit(0).cast("long")).alias("n_players"),
        F.coalesce("guitars", F.array().cast("array<bigint>")).alias("guitars"))


def player_field_types(lines: DataFrame) -> DataFrame:
    """One row with the type that all values of each player field share; ``VARIANT`` where they mix."""
    parsed = lines.select(JS.parse("value").alias("v"))
    return parsed.select(*[JS.member(F.col("v"), f.name).alias(f.name) for f in R.PLAYER_SCHEMA]).agg(
        *[F.schema_of_variant_agg(f.name).alias(f.name) for f in R.PLAYER_SCHEMA])


def player_lines_inferred(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Streamed players decoded with the types found in the whole player table.

    ``id``, ``name`` and ``band`` come as text, so a field that holds numbers
    in some lines and text in others loses neither. ``differs`` lists the
    fields whose value the declared types would turn into null. The run's
    ``types`` output has each field's inferred and declared type.
    """
    run = Run(spark, "player_lines_inferred", run_id)
    inferred = player_field_types(read_table(spark, folder, "player_lines")).first().asDict()
    declared = {f.name: f.dataType for f in R.PLAYER_SCHEMA}
    spark.createDataFrame([(name, inferred[name], kind.simpleString()) for name, kind in declared.items()],
                          "field STRING, inferred STRING, declared STRING").write.mode("overwrite").parquet(
        run.output("types"))
    v = F.col("v")

    def text(name: str):
        kind = "bigint" if inferred[name] == "BIGINT" else "string"
        return F.try_variant_get(JS.member(v, name), "$", kind).cast("string").alias(name)

    lost = F.array(*[F.when(JS.wrong_type(v, name, declared[name]), F.lit(name)) for name in sorted(declared)])
    players = stream_table(spark, folder, "player_lines").where(~is_blank("value")).select(JS.parse("value").alias("v"))
    return run_append(run, players.select(
        text("id"), text("name"), JS.typed_member(v, "guitars", declared["guitars"]).alias("guitars"), text("band"),
        F.array_compact(lost).alias("differs")),
        "id STRING, name STRING, guitars ARRAY<BIGINT>, band STRING, differs ARRAY<STRING>")


def _cols(ddl: str) -> list[str]:
    return [part.strip().split(" ", 1)[0] for part in _split_top(ddl)]


def _split_top(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out
