"""The entry point for `python -m clickloom.llm` and for `spark-submit`."""

from clickloom.llm.cli import main

if __name__ == "__main__":
    main()
