"""The command line runs the archive, silver and gold jobs against folders of files."""

from barworks import cli
from barworks.sources.layers import Layers


def test_archive_silver_gold_from_the_command_line(spark, scratch):
    lines = spark.createDataFrame(
        [(i, "f", "A", str(1704067200 + 7200 * i), "1", "3", "1", str(2 + i % 3), "1", "1") for i in range(40)],
        "seq bigint, src_file string, symbol string, Timestamp string, Open string, High string, Low string, "
        "Close string, Volume string, Weighted_Price string",
    )
    lines.write.parquet(f"{scratch}/lines")
    root = f"{scratch}/layers"
    cli.main(["archive-load", "--root", root, "--archive", f"{scratch}/lines", "--tail", "0"])
    cli.main(["silver", "--root", root])
    cli.main(["gold", "--root", root])
    layers = Layers(spark, root)
    assert layers.read("bronze").count() == 40
    assert layers.read("silver").count() == 4  # 40 bars two hours apart span four days
    assert layers.read("gold").count() == 4
