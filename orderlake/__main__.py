"""Entry point for `python -m orderlake` and for `spark-submit`."""

from orderlake.cli import main

if __name__ == "__main__":
    main()
