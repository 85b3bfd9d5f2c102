import pytest

from siltflow.runtime.files import Journal


def test_write_new_does_not_overwrite_existing_file(folder):
    file_path = folder / "notes" / "one.txt"
    file_path.write_new("première")
    with pytest.raises(FileExistsError):
        file_path.write_new("second")
    assert file_path.read_text() == "première"
    assert file_path.parent.names() == ["one.txt"]


def test_missing_folder_has_no_entries(folder):
    assert (folder / "missing").names() == []


def test_journal_reads_latest_version_by_default(folder):
    assert (Journal(folder).edition(), Journal(folder).read()) == (0, {})
    for version in range(1, 19):
        assert Journal(folder).write({"number": version}) == version
        assert Journal(folder).read() == {"number": version}
    assert Journal(folder).read(5) == {"number": 5}


def test_journal_rejects_second_write_from_same_base_version(folder):
    journal = Journal(folder)
    journal.write({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        journal.write({"by": "second"}, after=0)
    assert journal.read() == {"by": "first"}
