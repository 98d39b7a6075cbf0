"""Sources: the project's tables, archive files on disk, landed JSON lines and word lists."""
