"""Run a job: `python -m aislewise --help`."""

from aislewise.cli import main

if __name__ == "__main__":
    main()
