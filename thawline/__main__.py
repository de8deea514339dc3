"""CLI entry point. Run `python -m thawline --help`, or pass this file to `spark-submit`."""

from thawline.cli import main

if __name__ == "__main__":
    main()
