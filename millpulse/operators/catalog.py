"""The machine catalog: listing and resolving machines by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.functions.columns import status_colour


def list_equipment(equipment: DataFrame) -> DataFrame:
    """Every machine with id, name, type, location and stored status, by id."""
    return equipment.select("id", "name", "equipment_type", "location", "status").orderBy("id")


def find_equipment(equipment: DataFrame) -> DataFrame:
    """One row per exact name: the machine with the lowest id bearing it, its status
    colour and how many machines share the name. An aggregate, so it never gathers
    one name's machines into a sorted window."""
    row = F.struct("id", "equipment_type", "location", "status")
    return (
        equipment.groupBy("name")
        .agg(F.min_by(row, F.col("id")).alias("_m"), F.count("*").alias("duplicates"))
        .select("name", F.col("_m.id").alias("id"), F.col("_m.equipment_type").alias("equipment_type"),
                F.col("_m.location").alias("location"), F.col("_m.status").alias("status"),
                status_colour(F.col("_m.status")).alias("colour"), "duplicates")
    )
