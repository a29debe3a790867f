from pitchdex.cli import main

main()
