"""Picture files, the writer that puts them in place together, and jobs that open them, on pictures made up here."""

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldscope.functions import pictures
from fieldscope.operators import datasets
from fieldscope.plans import dataset_prep
from fieldscope.sinks.files import write_files
from fieldscope.sinks.yolo import write_yolo_dataset


def _picture(seed, height=30, width=40, channels=1):
    return np.random.default_rng(seed).integers(0, 256, (height, width, channels), dtype=np.uint8)


def _filtered_png(picture):
    """A PNG file whose rows use all five row methods in turn."""
    height, width, channels = picture.shape
    rows = (picture[..., ::-1] if channels == 3 else picture).reshape(height, -1).astype(int)
    raw = b""
    for y, row in enumerate(rows):
        up = rows[y - 1] if y else np.zeros_like(row)
        left, corner = (np.r_[np.zeros(channels, int), r[:-channels]] for r in (row, up))
        nearest = np.array([min((a, b, c), key=lambda v: abs(a + b - c - v)) for a, b, c in zip(left, up, corner)])
        base = [0, left, up, (left + up) // 2, nearest][y % 5]
        raw += bytes([y % 5]) + ((row - base) % 256).astype(np.uint8).tobytes()
    head = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2}[channels], 0, 0, 0)
    chunks = [(b"IHDR", head), (b"IDAT", zlib.compress(raw)[:50]), (b"IDAT", zlib.compress(raw)[50:]), (b"IEND", b"")]
    return pictures.SIGNATURE + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in chunks)


@pytest.mark.parametrize("channels", [1, 3])
def test_png_round_trip(channels):
    picture = _picture(1, channels=channels)
    assert (pictures.read_png(pictures.png_bytes(picture)) == picture).all()
    assert (pictures.read_png(_filtered_png(picture)) == picture).all()
    for broken in (b"", b"text", pictures.png_bytes(picture)[:60]):
        with pytest.raises(pictures.UnreadablePicture):
            pictures.read_png(broken)


def _tree(folder):
    return sorted(str(p.relative_to(folder)) for p in folder.rglob("*") if p.is_file())


def test_files_appear_together_or_not_at_all(spark, tmp_path):
    out = tmp_path / "out"
    rows = spark.createDataFrame([(f"a/{k}.txt", str(k).encode(), None) for k in range(40)], "path string, content binary, origin string").repartition(4)
    fails = spark.createDataFrame([("a/new.txt", None, str(tmp_path / "missing"))], rows.schema)
    with pytest.raises(Exception, match="missing"):
        write_files(rows.union(fails), str(out))
    assert _tree(out) == []
    write_files(rows, str(out))
    assert _tree(out) == sorted(f"a/{k}.txt" for k in range(40))
    (out / "a/7.txt").unlink()
    (out / "a/8.txt").write_text("torn")
    write_files(rows.where("path <> 'a/9.txt'").unionByName(spark.createDataFrame([("b.txt", None, str(out / "a/9.txt"))], rows.schema)), str(out))
    assert (out / "a/7.txt").read_text() == "7" and (out / "a/8.txt").read_text() == "8" and (out / "b.txt").read_text() == "9"
    assert len(_tree(out)) == 41 and sorted(os.listdir(out)) == ["a", "b.txt"]
    write_files(rows.limit(0), str(out))


def test_data_set_with_pictures_reports_what_is_left_out(spark, tmp_path):
    images = [(0, "a.png", 1024, 1024), (1, "b.png", 1024, 1024)]
    docs = spark.createDataFrame([(s, images, [(5, 0, [0.0, 0.0, 16.0, 8.0], 1, 1.0, 0)]) for s in ("north", "south")],
                                 "source string, images array<struct<id bigint, file_name string, width int, height int>>, "
                                 "annotations array<struct<id bigint, image_id bigint, bbox array<double>, category_id int, area double, iscrowd int>>")
    manifest = datasets.build_manifest(docs).withColumn("split", F.when(F.col("coco_image_id") == 0, "val").otherwise("train"))
    labels = datasets.yolo_labels(manifest, datasets.parse_boxes(manifest)).join(manifest.select("source", "coco_image_id", "path"), ["source", "coco_image_id"])
    for source in ("north", "south"):
        (tmp_path / "in" / source).mkdir(parents=True)
        (tmp_path / "in" / source / "a.png").write_text(source)
    out = tmp_path / "out"
    left_out = write_yolo_dataset(labels, str(out), str(tmp_path / "in"))
    assert _tree(out) == ["data.yaml", "images/val/a.png", "labels/train/b.txt", "labels/val/a.txt"]
    assert (out / "images/val/a.png").read_text() == "north"
    assert sorted(tuple(r) for r in left_out.collect()) == [
        ("north", 1, "north/b.png", "picture missing"), ("south", 0, "labels/val/a.txt", "name taken"), ("south", 1, "labels/train/b.txt", "name taken")]


def _windows(spark, folder, n=12):
    draw, rows, direct = np.random.default_rng(5), [], {}
    for k in range(3):
        picture = _picture(k, channels=3 if k else 1)
        (folder / f"p{k}.png").write_bytes(pictures.png_bytes(picture))
        for i in range(n):
            x1, y1 = int(draw.integers(0, 39)), int(draw.integers(0, 29))
            x2, y2 = int(draw.integers(x1 + 1, 41)), int(draw.integers(y1 + 1, 31))
            rows.append(("m", "FN", f"p{k}", i, x1, y1, x2, y2, str(folder / f"p{k}.png")))
            direct[f"p{k}", i] = picture[y1:y2, x1:x2]
    rows += [("m", "FN", "gone", 0, 0, 0, 4, 4, str(folder / "gone.png"))]
    return direct, spark.createDataFrame(rows, "model string, kind string, image_key string, idx int, wx1 int, wy1 int, wx2 int, wy2 int, picture string")


def test_augmented_boxes_still_cover_their_heads(spark, tmp_path):
    (tmp_path / "in").mkdir()
    text = "0 0.25 0.25 0.1 0.05\n0 0.6 0.3 0.0303 0.2\n0 0.5 0.5 0 0\n"
    direct = {}
    for k in range(6):
        picture = _picture(k, 1024, 1024)
        (tmp_path / f"in/p{k}.png").write_bytes(pictures.png_bytes(picture))
        for i, (x1, y1, x2, y2) in enumerate([(205, 230, 307, 282), (599, 205, 630, 410)]):
            xs, ys = np.arange(1024) + 0.5, np.arange(1024) + 0.5
            box = [(204.8, 230.4, 307.2, 281.6), (598.8864, 204.8, 629.9136, 409.6)][i]
            direct[f"p{k}", i] = picture[(ys >= box[1]) & (ys <= box[3])][:, (xs >= box[0]) & (xs <= box[2])].mean()
    labels = spark.createDataFrame([(f"labels/p{k}.txt", text) for k in range(6)] + [("labels/p0.v2.txt", "")], "path string, content string")
    (tmp_path / "in/p0.v2.png").write_bytes(pictures.png_bytes(_picture(9)))
    rows = dataset_prep.augment_pictures(labels, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r["image_key"], r["box_idx"]): pytest.approx(r["grey"]) for r in rows if r["box_idx"] < 2} == direct
    assert all(r["grey"] is None for r in rows if r["box_idx"] == 2) and len({(r["hflip"], r["vflip"]) for r in rows}) > 1
    assert len(_tree(tmp_path / "out")) == 14 and (tmp_path / "out/labels/p0.v2.txt").read_text() == ""
    assert (tmp_path / "out/labels/p1.txt").read_text().count("\n") == 3
