"""People who are registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import components
from salesmart.runtime import materialize


def registered_people(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """``customer_id``, ``first_name``, ``last_name`` and ``birthdate`` of the cleaned customers that have all of them."""
    births = demographics.select(F.upper("cid").alias("number"), F.col("bdate").alias("birthdate"))
    found = customers.withColumn("number", F.upper("cst_key")).join(births, "number")
    return found.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), "birthdate"
    ).dropna()


def duplicate_people(people: DataFrame) -> DataFrame:
    """Ids of one person: same birthdate, and full names equal or one character apart.

    Ids linked through others are one person too, named ``person_id`` after the largest id.

    Two names are one replacement apart if they are equal without the character at one
    place, and one insertion apart if one of them equals the other without some character.
    So every name is grouped with others by these shortened forms, and all names of a group
    are tied to one of them: no pairs are compared, however many people share a name.
    """
    full = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    ids = people.select("customer_id", "birthdate", full.alias("name")).distinct()
    # Nodes are negative ids, as components are named after their smallest node.
    ids = materialize(ids.withColumn("node", -F.col("customer_id").cast("long")), "people")
    names = ids.groupBy("birthdate", "name").agg(F.min("node").alias("first"))
    same = ids.join(names, ["birthdate", "name"]).select("node", "first")

    without = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    places = F.sequence(F.lit(1), F.length("name"))
    forms = F.flatten(F.array(
        F.array(F.struct(F.col("name").alias("form"), F.lit(0).alias("place"), F.lit(True).alias("whole"))),
        F.transform(places, lambda i: F.struct(without(i).alias("form"), F.lit(0).alias("place"), F.lit(False).alias("whole"))),
        F.transform(places, lambda i: F.struct(without(i).alias("form"), i.alias("place"), F.lit(False).alias("whole"))),
    ))
    shortened = names.select("birthdate", "first", F.explode(forms).alias("f")).select("birthdate", "first", "f.*")
    group = ["birthdate", "form", "place"]
    # Shortened forms at place 0 only meet where some name is that form.
    hubs = shortened.groupBy(group).agg(F.min("first").alias("hub"), F.max("first").alias("last"), F.bool_or("whole").alias("any_whole"))
    hubs = hubs.where("hub != last AND (place > 0 OR any_whole)").select(*group, "hub")
    close = shortened.join(hubs, group).select("first", "hub")

    found = components(same.union(close).toDF("a", "b"))
    sizes = found.groupBy("component").agg(F.count("*").alias("ids"))
    return found.join(sizes, "component").select(
        (-F.col("node")).cast("int").alias("customer_id"), (-F.col("component")).cast("int").alias("person_id"), "ids"
    )
