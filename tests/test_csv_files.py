"""CSV files with line breaks, quotes and faults inside; all files are made up for the tests."""

from __future__ import annotations

import csv
import random

from starload.schemas import NULL_TOKENS, SOURCE_HEADER
from starload.sources import csv_files
from starload.sources.csv_files import read_csv_files

HEADER = ",".join(SOURCE_HEADER)


def test_records_come_back_as_written(spark, tmp_path):
    rng = random.Random(4)
    wanted = {}
    for name in ("a.csv", "b.csv", "c.csv"):
        end = "\r\n" if name == "b.csv" else "\n"
        with open(tmp_path / name, "w", newline="") as file:
            file.write(("﻿" if name == "c.csv" else "") + HEADER + end)
            writer = csv.writer(file, lineterminator=end)
            for number in range(300):
                text = "".join(rng.choices(["\n", "\r\n", '"', ",", " ", "x", "é", "\\", "NA"], k=rng.randint(0, 8)))
                writer.writerow(["7", "A", text, number, "1/2/2024 9:00", "1.50", rng.choice(["", "12", "12.0"]), "Spain"])
                wanted[name, number] = None if text in NULL_TOKENS else text
    found = read_csv_files(spark, str(tmp_path)).collect()
    assert all(r.reason is None and r.country == "Spain" and r.quantity == r.id and r.unitprice == 1.5 for r in found)
    assert {(r.source_file, r.id): r.description for r in found} == wanted and len(found) == len(wanted)


def test_faults_are_named_and_folders_become_columns(spark, tmp_path):
    good = "1,A,TEXT,2,1/2/2024 9:00,1.5,1,Spain"
    files = {
        "load_date=2024-01-02/x.csv": [HEADER, good, "1,A", good + ",more", good.replace(",2,", ",two,"), "", '1,A,"T\n\nT",2,1/2/2024 9:00,1,1,x'],
        "load_date=2024-01-03/x.csv": [HEADER.replace("CustomerID", "Customer ID"), good],
        "load_date=2024-01-03/y.csv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = read_csv_files(spark, str(tmp_path)).collect()
    assert sorted((str(r.load_date), r.id, r.reason) for r in found if r.reason) == [
        ("2024-01-02", 1, "fields"), ("2024-01-02", 2, "fields"), ("2024-01-02", 3, "quantity"), ("2024-01-03", 0, "header"),
    ]
    assert sorted((r.id, r.description) for r in found if not r.reason) == [(0, "TEXT"), (4, "T\n\nT")]


def test_headers_are_found_without_sorting_all_records(spark, tmp_path, monkeypatch):
    (tmp_path / "x.csv").write_text(HEADER + "\n1,A,TEXT,2,1/2/2024 9:00,1.5,1,Spain\n")
    plans, join = [], csv_files.join_small

    def recorded(big, small, *args, **kwargs):
        plans.append(small._jdf.queryExecution().toString())
        return join(big, small, *args, **kwargs)

    monkeypatch.setattr(csv_files, "join_small", recorded)
    assert [(r.id, r.reason) for r in read_csv_files(spark, str(tmp_path)).collect()] == [(0, None)]
    assert plans and not any("SortAggregate" in plan for plan in plans)
