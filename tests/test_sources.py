"""Folders of gzipped log objects: nested paths, corrupt and non-UTF-8 files, streaming pickup."""

import gzip
import os
from syncledger.plans.logset import LogSet
from syncledger.sources.log_objects import read_log_folder


def _gz(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_missing_folder_gives_empty_table(spark, scratch):
    objects = read_log_folder(spark, os.path.join(scratch, "does-not-exist"))
    assert objects.count() == 0 and objects.columns == ["source_file", "text"]
    assert LogSet.from_objects(objects).entries.count() == 0
