"""Peers and the vulnerability index against comparisons of everyone with everyone."""

import numpy as np
import pandas as pd
from oracle import duckdb_rows

from macropanel import jobs
from macropanel.plans import comparison_sql as CS

PROFILE_SCHEMA = "entity string, profile array<double>"


def test_peers_equal_a_full_comparison(spark, data_root):
    folder = f"{data_root}/sf0.1"
    want = {tuple(row[:2]): row[3] for row in duckdb_rows(folder, CS.PEER_ECONOMIES_SQL)[1]}
    got = {(r.entity, r.peer_rank): r.distance for r in jobs.peer_economies(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) < 1e-9 for key in want)
