"""The command-line runner finds jobs by name and passes their locations."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import find_job, main
from tillroll.schema import SALES_HEADER


def test_unknown_job_is_refused():
    assert find_job("no_such_job") is None
    assert main(["no_such_job", "/nowhere"]) == 2


def test_runs_a_data_folder_job(spark, data_root, capsys):
    assert main(["top_products", os.path.join(data_root, "sf0.001"), "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "rank" in out and "product_id" in out


def test_runs_a_file_job_with_locations(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    os.makedirs(os.path.join(root, "in"))
    with open(os.path.join(root, "in", "a.csv"), "w") as fh:
        fh.write(SALES_HEADER + "\n")
        fh.write("O1,C1,P7,Home,1,0,4,UPI,2024-01-01,1,North,No,1.00,1,1,30,Male\n")
    assert main(["product_count_job", os.path.join(root, "in"), os.path.join(root, "out")]) == 0
    out = capsys.readouterr().out
    assert "P7" in out and "'ok': 1" in out
