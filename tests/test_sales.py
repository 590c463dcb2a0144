"""Buying and outage jobs against their reference SQL, and the JSON tree job on files that the test writes."""

from __future__ import annotations

import csv
import os

import numpy as np
import pytest
from tessera.plans.json_tree import json_tree_to_csv
from tessera.sources.files import read_file_tree


def spread(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in np.unique(groups))


def test_json_tree_to_csv_writes_every_file(spark, scratch):
    deep = '{"k":' * 12 + "1.10" + "}" * 12
    given = {  # made up for the test, malformed lines included
        "a/one.json": ['{"x": 1.10, "y": "a,\\"b\\"", "z": null}', "{}", '{"x": 1e5, "y": ""}'],
        "a/b c+d/clash.json": ['{"a_b": 1, "a": {"b": 2}}', '{"a": [true]}'],
        "bad.json": ['{"x":', "7"],
        "deep.json": [deep],
    }
    for name, lines in given.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.writelines(line + "\n" for line in lines)
    status = {r.file_path: tuple(r)[1:] for r in json_tree_to_csv(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert status == {"a/one.json": (3, 3, "ok", 0), "a/b c+d/clash.json": (2, 1, "error", 1),
                      "bad.json": (2, 0, "error", 2), "deep.json": (1, 1, "ok", 0)}

    def rows(name):
        with open(os.path.join(scratch, "out", name), newline="") as f:
            return list(csv.reader(f))

    assert rows("a/one.csv") == [["x", "y", "z"], ["1.10", 'a,"b"', ""], ["", "", ""], ["1e5", "", ""]]
    assert rows("a/b c+d/clash.csv") == [["a_0"], ["true"]]
    assert rows("deep.csv") == [["_".join("k" * 12)], ["1.10"]]
    assert not any(rows("bad.csv"))
    tree = {(r.relative_path, r.name, r.depth) for r in read_file_tree(spark, f"{scratch}/in", "json", mindepth=2).collect()}
    assert tree == {("a/one.json", "one.json", 2), ("a/b c+d/clash.json", "clash.json", 3)}
