"""Raw-file readers and the command-line jobs on small made-up files."""

from __future__ import annotations

import bz2
import os

from fieldbook.plans import cli
from fieldbook.sources.files import read_observation_files, read_page_dump

# Made-up observation CSV in the eight-field daily layout.
OBS_CSV = """ST1,18820101,TMAX,50,,,6,
ST1,18800101,TMAX,10,,,6,
ST1,18800102,TMAX,30,,I,6,1800
ST1,18800101,TMIN,-20,,,6,
ST1,18800102,TMIN,-5,,,6,
ST1,18800103,TMIN,,,,6,
ST1,18800103,TMAX,,,,6,
ST2,18810101,TMIN,0,,,6,
ST3,18810101,PRCP,7,,,6,
,18810101,TMAX,99,,,6,
"""


def test_observation_files_and_jobs(spark, scratch):
    path = os.path.join(scratch, "obs.csv")
    with open(path, "w") as f:
        f.write(OBS_CSV)
    obs = read_observation_files(spark, [path])
    assert obs.count() == 10
    assert obs.where("source_file LIKE '%obs.csv'").count() == 10
    cli.main(["station-means", os.path.join(scratch, "means"), path])
    lines = sorted(r.value for r in spark.read.text(os.path.join(scratch, "means")).collect())
    assert lines == ["ST1,-12.5,30.0", "ST2,0.0,0"]
    cli.main(["station-series", os.path.join(scratch, "series"), path])
    lines = sorted(r.value for r in spark.read.text(os.path.join(scratch, "series")).collect())
    assert lines == ["ST1, [(1880, -12.5, 20.0), (1882, 0.0, 50.0)]", "ST2, [(1881, 0.0, 0.0)]"]


def test_bz2_page_dump_gives_same_ranks(spark, scratch):
    from tests.test_graph import DUMP, EXPECTED_RANKS
    path = os.path.join(scratch, "dump.xhtml.bz2")
    with open(path, "wb") as f:
        f.write(bz2.compress(("\n".join(DUMP) + "\n").encode("utf-8")))
    assert read_page_dump(spark, [path]).count() == len(DUMP)
    out = os.path.join(scratch, "top")
    cli.main(["pagerank", out, path, "--k", "5", "--style", "tuple"])
    lines = [r.value for r in spark.read.text(out).collect()]
    expected = EXPECTED_RANKS[("all", "redistribute", 0.15)]
    assert [x.rsplit(",", 1)[1][:-1] for x in lines] == ["C", "A", "B", "E", "D"]
    for x in lines:
        rank, page = x[1:-1].split(",")
        assert abs(float(rank) - expected[page]) < 1e-9


def test_train_and_predict_from_csv_files(spark, sf001, scratch):
    labelled = spark.read.parquet(f"{sf001}/checklist_lines.parquet").select("line")
    scored = spark.read.parquet(f"{sf001}/checklist_score_lines.parquet").select("line")
    labelled.write.text(os.path.join(scratch, "train"))
    scored.write.text(os.path.join(scratch, "score"))
    model = os.path.join(scratch, "model")
    cli.main(["train", model, os.path.join(scratch, "train")])
    out = os.path.join(scratch, "pred")
    cli.main(["predict", model, out, os.path.join(scratch, "score")])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert "(SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS)" in lines
    rows = [x for x in lines if not x.startswith("(SAMPLING_EVENT_ID")]
    assert len(rows) == scored.where("split(line, ',')[2] != 'LATITUDE'").count()
    assert all(x.endswith(",0.0)") or x.endswith(",1.0)") for x in rows)
