"""Mending damaged user and track ids: stray spaces, wrong case, and track ids that lost their last character."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_ID = r"\A[0-9a-f]{40}\z"
TRACK_ID = r"\ATR[A-Z]{5}[0-9A-F]{11}\z"
TRACK_LENGTH = 18


def repair_ids(plays: DataFrame) -> DataFrame:
    """``plays`` with ``sound`` and ``repaired``; where sound, both ids are mended, otherwise the row is as it was.

    Spaces at either end go; A to Z becomes lower case in user ids and upper case in track ids. A track id without its last character
    is completed if exactly one sound track id of the table begins with it.
    """
    user = F.translate(F.trim("user_id"), string.ascii_uppercase, string.ascii_lowercase)
    track = F.translate(F.trim("track_id"), string.ascii_lowercase, string.ascii_uppercase)
    clean = plays.withColumn("_user", user).withColumn("_track", track)
    cut = clean.where(F.length("_track") == TRACK_LENGTH - 1).select(F.col("_track").alias("_cut")).distinct()
    known = clean.where(F.col("_track").rlike(TRACK_ID)).select(F.left("_track", F.lit(TRACK_LENGTH - 1)).alias("_cut"), "_track").distinct()
    whole = known.join(cut, "_cut", "left_semi").groupBy("_cut").agg(F.count(F.lit(1)).alias("_n"), F.min("_track").alias("_whole"))
    mended = clean.join(whole.where("_n = 1").drop("_n"), F.col("_track") == F.col("_cut"), "left").withColumn("_track", F.coalesce("_whole", "_track"))
    sound = F.coalesce(F.col("_user").rlike(USER_ID) & F.col("_track").rlike(TRACK_ID), F.lit(False))
    changed = (F.col("_user") != F.col("user_id")) | (F.col("_track") != F.col("track_id"))
    pick = lambda name, new: F.when(F.col("sound"), F.col(new)).otherwise(F.col(name)).alias(name)
    new = {"user_id": pick("user_id", "_user"), "track_id": pick("track_id", "_track")}
    flagged = mended.withColumn("sound", sound).withColumn("repaired", F.col("sound") & changed)
    return flagged.select(*[new.get(c, F.col(c)) for c in plays.columns], "sound", "repaired")
