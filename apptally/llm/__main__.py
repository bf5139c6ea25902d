"""Run one of the named text queries: `python -m apptally.llm NAME --data FOLDER --output PATH`."""

from apptally.llm.command_line import run_command
from apptally.llm.queries import NAMED_QUERIES

if __name__ == "__main__":
    run_command(NAMED_QUERIES)
