"""Entry point for `python -m roamlens` and for `spark-submit`."""

from roamlens.cli import main

if __name__ == "__main__":
    main()
