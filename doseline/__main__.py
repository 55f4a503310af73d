from doseline.cli import main

raise SystemExit(main())
