"""The pairing job on real folders of CSV files, built by each test.

Expected outputs follow the job's rules: every comma splits, the key is the
first left header name also on the right, keys are trimmed of U+0000-U+0020
only, short and blank-key rows are dropped, header lines are data, and
unmatched rows of either side produce nothing.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

CASES = [
    # name, left files, right files, expected lines (None: the job fails)
    ("basic_unmatched_dropped",
     {"a.csv": "id,name\n1,ann\n2,bob\n3,cy\n"},
     {"a.csv": "city,id\noslo,1\nlima,2\nrome,9\n"},
     ["id,name,city,id", "1,ann,oslo,1", "2,bob,lima,2"]),
    ("header_per_left_file",
     {"a.csv": "id,v\n1,a\n", "b.csv": "id,v\n1,a\n"},
     {"a.csv": "id,w\n1,x\n"},
     ["id,v,id,w", "id,v,id,w", "1,a,1,x", "1,a,1,x"]),
    ("only_top_level_csv",
     {"a.csv": "id,v\n1,a\n", "n.txt": "1,t\n", "sub/c.csv": "1,s\n", "d=1/p.csv": "1,p\n", "x.csv/part-0.txt": "1,x\n", "a.csv.bak": "1,b\n"},
     {"a.csv": "id,w\n1,x\n"},
     ["id,v,id,w", "1,a,1,x"]),
    ("left_order_picks_one_key",
     {"a.csv": "a,b\n1,2\n"},
     {"a.csv": "b,a\n9,1\n2,8\n"},
     ["a,b,b,a", "1,2,9,1"]),
    ("header_case_sensitive", {"a.csv": "id,v\n1,a\n"}, {"a.csv": "ID,w\n1,x\n"}, []),
    ("header_not_trimmed", {"a.csv": "v, id\na,1\n"}, {"a.csv": "id,w\n1,x\n"}, []),
    ("duplicate_names_first_wins",
     {"a.csv": "id,id\n1,2\n"},
     {"a.csv": "w,id,id\nx,1,7\ny,2,1\n"},
     ["id,id,w,id,id", "1,2,x,1,7"]),
    ("leading_empty_name_matches", {"a.csv": ",v\n1,a\n"}, {"a.csv": ",w\n1,x\n"}, ["1,a,1,x"]),
    ("trailing_empty_name_dropped", {"a.csv": "v,\na,1\n"}, {"a.csv": "w,\nx,1\n"}, []),
    ("all_comma_header", {"a.csv": ",,\n1,a,b\n"}, {"a.csv": ",w\n1,x\n"}, []),
    ("key_trimmed_payload_kept",
     {"a.csv": "id,v\n\t1 , a \n2\u00a0,b\n"},
     {"a.csv": "id,w\n1,x\n2,y\n"},
     ["id,v,id,w", "\t1 , a ,1,x"]),
    ("quotes_are_plain_text",
     {"a.csv": "name,id\n\"Doe, J\",1\nRoe,\"1\"\nPoe,1\n"},
     {"a.csv": "id,w\n1,x\n"},
     ["name,id,id,w", "Poe,1,1,x"]),
    ("keys_are_strings",
     {"a.csv": "id,v\n01,a\n1.0,b\nA,c\nnull,d\n"},
     {"a.csv": "id,w\n1,x\na,y\nnull,z\n"},
     ["id,v,id,w", "null,d,null,z"]),
    ("short_blank_and_long_rows",
     {"a.csv": "v,id\na\nb,\nc,  \n\nd,1,extra\n"},
     {"a.csv": "w,id\nx,1\ny,\n"},
     ["v,id,w,id", "d,1,extra,x,1"]),
    ("crlf_no_final_newline",
     {"a.csv": "v,id\r\na,1\r\nb,2"},
     {"a.csv": "id,w\n1,x\n2,y\n"},
     ["v,id,id,w", "a,1,1,x", "b,2,2,y"]),
    ("lone_cr_stays_inside_a_line",
     {"a.csv": "id,v\n1,a\rb\n"},
     {"a.csv": "id,w\n1,x\n"},
     ["id,v,id,w", "1,a\rb,1,x"]),
    ("bom_kept_on_first_line",
     {"a.csv": "\ufeffk,id\nk,1\n", "b.csv": "k,id\n\ufeffk,2\n"},
     {"a.csv": "id,w\n1,x\n"},
     ["\ufeffk,id,id,w", "k,id,id,w", "k,1,1,x"]),
    ("copies_all_pair", {"a.csv": "id\n1\n1\n1\n"}, {"a.csv": "id\n1\n"}, ["id,id", "1,1", "1,1", "1,1"]),
    ("empty_first_line", {"a.csv": "\nid,v\n1,a\n"}, {"a.csv": "id,w\n1,x\n"}, None),
    ("zero_byte_file", {"a.csv": ""}, {"a.csv": "id,w\n1,x\n"}, None),
    ("no_csv_files", {"n.txt": "id,v\n"}, {"a.csv": "id,w\n1,x\n"}, None),
]


def _stage(root: Path, files: dict[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        p = root / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(text.encode("utf-8"))
    return str(root)


def _read_lines(path: str) -> list[str]:
    data = Path(path).read_bytes()
    if not data:
        return []
    assert data.endswith(b"\n")
    return data[:-1].decode("utf-8").split("\n")


def test_command_line_options_combine(spark, tmp_path):
    from rowpair.__main__ import main

    lf = _stage(tmp_path / "type1", {"a.csv": "id,v\n1,a\n2,b\n,c\n"})
    rf = _stage(tmp_path / "type2", {"a.csv": "id,w\n1,x\n"})
    out, errors = tmp_path / "out", tmp_path / "errors"
    options = ["--shards", "3", "--keep-unmatched", "--errors-folder", str(errors)]
    assert main(["--type1-folder", lf, "--type2-folder", rf, "--output-folder", str(out), *options]) == 0
    shards = sorted(out.glob("*.csv"))
    assert len(shards) == 3
    assert Counter(line for s in shards for line in _read_lines(str(s))) == Counter(["id,v,id,w", "1,a,1,x", "2,b"])
    assert [r["reason"] for r in spark.read.json(str(errors)).collect()] == ["blank_key"]
