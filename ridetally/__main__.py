"""Entry point. Run as `python -m ridetally`, or pass this file to `spark-submit`."""

from ridetally.cli import main

raise SystemExit(main())
