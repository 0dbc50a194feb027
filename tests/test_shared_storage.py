"""Batches that were written in part, and components of long chains."""

from __future__ import annotations

import os

from loginlens.operators.components import connected_components
from loginlens.plans.campaigns import connected_sources


def test_a_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(600)] + [(900, 901), (950, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(601)} | {900: 900, 901: 900}


def test_a_long_chain_of_sources_is_one_campaign(spark):
    links = [(f"s{i:03}", f"t{i + j}") for i in range(500) for j in (0, 1)]
    got = connected_sources(spark.createDataFrame(links, "source_ip string, target string")).collect()
    assert len(got) == 500 and {r.label for r in got} == {"s000"}
