from forgelens.cli import main

main()
