from needmap.cli import main

raise SystemExit(main())
