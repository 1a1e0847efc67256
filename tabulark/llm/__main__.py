"""CLI entry point for the corpus jobs: ``python -m tabulark.llm corpus copy_groups --data-dir DIR``."""

from tabulark.cli import main
from tabulark.llm import jobs

if __name__ == "__main__":
    main(subjects={"corpus": jobs})
