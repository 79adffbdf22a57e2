from shareshift.cli import main

main()
