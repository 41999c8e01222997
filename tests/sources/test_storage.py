from tablework.sources.storage import Folder


def test_write_read_list_and_remove_text_file(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/with space")
    folder.write_text("a/note.txt", "Ünï 😀")
    assert folder.read_text("a/note.txt") == "Ünï 😀"
    assert (folder.matching("*/*.txt"), folder.matching("absent")) == (
        ["a/note.txt"],
        [],
    )
    assert [folder.remove_file("a/note.txt") for _ in range(2)] == [True, False]


def test_publish_does_not_overwrite_existing_destination(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for staging_dir in ("first", "second"):
        folder.write_text(f"{staging_dir}/note.txt", staging_dir)
    assert [
        folder.publish(staging_dir, "final") for staging_dir in ("first", "second")
    ] == [True, False]
    assert folder.read_text("final/note.txt") == "first"
    assert folder.matching("*/*") == ["final/note.txt", "second/note.txt"]
