"""Graph analyses: ranking skills by co-occurrence and grouping companies by specialities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.graph import connected_components, pagerank
from hirescope.plans.skills import skill_codes, skill_cooccurrence

DAMPING = 0.85
TOLERANCE = 1e-10


def skill_pagerank(job_skills: DataFrame) -> DataFrame:
    """PageRank of every skill code over the undirected co-occurrence graph, edges weighted by
    the number of jobs requesting both codes; ranked 1 for the highest, ties by code."""
    nodes = skill_codes(job_skills).select(F.col("skill").alias("node")).distinct()
    pairs = skill_cooccurrence(job_skills)
    edges = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("postings").alias("weight"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(nodes, both, DAMPING, TOLERANCE)
    order = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return ranks.select(
        F.col("node").alias("skill_abr"),
        F.col("rank").alias("pagerank"),
        F.row_number().over(order).alias("rank_order"),
    )


def company_speciality_components(company_specialities: DataFrame) -> DataFrame:
    """Companies grouped into connected components linked by shared non-empty lower-cased
    speciality tokens: each company's component id (its smallest company id) and size."""
    nodes = company_specialities.select(F.col("company_id").alias("node"))
    links = company_specialities.where(F.col("speciality") != "").select(
        F.col("company_id").alias("node"), F.lower("speciality").alias("via")
    )
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("company_id"), F.col("component").alias("component_id"), "component_size"
    )
