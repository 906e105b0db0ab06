from innstar.cli import main

main()
