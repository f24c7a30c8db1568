"""Entry point for `python -m indexledger` and `spark-submit`."""

from indexledger.cli import main

if __name__ == "__main__":
    main()
